"""Session helpers: settings the library relies on and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job of the library expects. Times are reported in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Settings for the long-running streaming jobs: state lives in RocksDB (off
# the JVM heap, spilled to local disk, snapshotted to the checkpoint), and
# the changelog keeps each commit small.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def cluster_conf(input_tb: float, cores: int) -> dict[str, str]:
    """Shuffle and split sizes for a batch run over ``input_tb`` terabytes on
    ``cores`` executor cores.

    Input splits are 256 MB. Column pruning and map-side aggregation leave the
    shuffles far smaller than the input, so the shuffle starts at about one
    partition per 2 GB of input (at least three per core, at most 100,000, to
    keep map tasks times partitions manageable), and adaptive execution
    coalesces partitions towards 256 MB and splits skewed ones.
    """
    mb = input_tb * 1024 * 1024
    initial = max(cores * 3, min(int(mb / 2048), 100_000))
    return {
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "changelens") -> SparkSession:
    """A local session for tests, notebooks and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage, and it is an error to
    leave it unset. Only a local session without the setting gets a fresh
    folder under the system temp dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        current = tempfile.mkdtemp(prefix="changelens-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path below the checkpoint folder for intermediate tables of a job."""
    return os.path.join(checkpoint_dir(spark), name)
