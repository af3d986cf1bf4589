"""Streaming and batch readers of a change-event topic.

A topic is read either from Kafka (``format='kafka'``) or from Parquet files
that hold the same seven envelope columns, which is how archived or captured
records are replayed. Both give the consumer's envelope:
``key, value, topic, partition, offset, timestamp, timestampType``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.schemas import ENVELOPE_FIELDS, ENVELOPE_SCHEMA


def kafka_options(bootstrap: str, topic: str, starting: str = "earliest", **extra: str) -> dict[str, str]:
    """Options of Spark's Kafka source for one subscribed topic."""
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
    opts.update(extra)
    return opts


def read_earliest(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    topic: str = "changes",
    max_files_per_trigger: int | None = None,
    **kafka: str,
) -> DataFrame:
    """Stream a topic from its oldest retained record.

    ``fmt='kafka'`` reads the broker named in ``source`` (``host:port``);
    ``fmt='parquet'`` streams envelope files from the folder ``source``.
    A missing connector raises Spark's error; nothing falls back silently.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**kafka_options(source, topic, "earliest", **kafka))
        return reader.load()
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source).select(*ENVELOPE_FIELDS)


def end_positions(records: DataFrame) -> DataFrame:
    """Per partition, the next offset to read: one more than the greatest offset."""
    return records.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))


def start_positions(spark: SparkSession, source: str, kept_at: str, fmt: str = "parquet") -> DataFrame:
    """The end positions of a topic's files when a job first started.

    They are kept in the folder ``kept_at``, so that a restarted job also reads
    what arrived while it was down.
    """
    records = spark.read.schema(ENVELOPE_SCHEMA).format(fmt).load(source)
    end_positions(records).write.mode("ignore").parquet(kept_at)
    return spark.read.parquet(kept_at)


#: Up to so many topic partitions (a few MB of positions) are sent to every task.
MAX_BROADCAST_PARTITIONS = 100_000


def join_positions(records: DataFrame, positions: DataFrame, how: str = "left") -> DataFrame:
    """Records with the row of ``positions`` for their topic partition; there is one row per partition.

    A topic has few partitions with many records each, so the positions are read
    first and broadcast, and no record is shuffled. Should there be more than
    ``MAX_BROADCAST_PARTITIONS``, the planner chooses the join.
    """
    rows = positions.limit(MAX_BROADCAST_PARTITIONS + 1).collect()
    if len(rows) <= MAX_BROADCAST_PARTITIONS:
        positions = F.broadcast(records.sparkSession.createDataFrame(rows, positions.schema))
    return records.join(positions, "partition", how)


def after_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after a saved position per partition (``partition, next_offset``).

    Partitions without a saved position are read in full.
    """
    joined = join_positions(records, positions)
    kept = joined.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
    return kept.select(*records.columns)


def read_latest(
    spark: SparkSession,
    source: str,
    positions: DataFrame | None = None,
    fmt: str = "parquet",
    topic: str = "changes",
    **kafka: str,
) -> DataFrame:
    """Stream only records that arrive after the start, without committing offsets.

    With Kafka this is ``startingOffsets='latest'``. For files, ``positions``
    holds the per-partition ``next_offset`` saved at start (see ``start_positions``)
    and only records at or after it are kept. Without ``positions``, files are read from the start.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**kafka_options(source, topic, "latest", **kafka))
        return reader.load()
    stream = spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt).load(source).select(*ENVELOPE_FIELDS)
    if positions is None:
        return stream
    return after_positions(stream, positions)
