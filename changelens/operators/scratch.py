"""Intermediate tables of a job in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from changelens.session import scratch_path


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


#: Has Spark delete a query's shuffle files when the query ends, not when its plan is garbage-collected.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str) -> None:
    """Write the frame as a Parquet table; its shuffle files go once it is written, since later steps read the table."""
    with setting(df.sparkSession, _CLEANUP, "true"):
        df.write.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes a frame as a Parquet table and reads it back; on leaving, those tables are deleted.

    Whatever is still needed afterwards must have been written elsewhere by then
    (see ``components.materialize``), since lazy frames read their tables late.
    """
    root = scratch_path(spark, f"temporary-{uuid.uuid4().hex}")
    count = 0

    def save(df: DataFrame) -> DataFrame:
        nonlocal count
        count += 1
        write_table(df, f"{root}/{count}")
        return spark.read.parquet(f"{root}/{count}")

    try:
        yield save
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
