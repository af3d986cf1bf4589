"""Reports over captured SSE text: frame health, reconciliation with the topic,
late deliveries, and recovery of events the relay never published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens import tables
from changelens.functions.decode import parse_payloads
from changelens.functions.predicates import is_human
from changelens.functions.timecols import MICROS, truncate, utc_day_of_seconds
from changelens.operators.components import materialize
from changelens.operators.merge import earliest_by_key
from changelens.sources.events import parse_records
from changelens.sources.sse import chunk_payloads, extract_sse_payloads, frame_stats
from changelens.sources.tables import read_records, read_sse_chunks
from changelens.streaming.sinks import publish_batch


def unique_chunks(chunks: DataFrame) -> DataFrame:
    """One row per chunk_id; rows equal in chunk_id are copies."""
    return chunks.dropDuplicates(["chunk_id"])


def sse_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured SSE text as keyless topic records, one per event payload."""
    return extract_sse_payloads(unique_chunks(read_sse_chunks(spark, data_dir)))


def capture_frame_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per captured chunk: frames by kind, line ends and length."""
    return frame_stats(unique_chunks(read_sse_chunks(spark, data_dir)))


def captured_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured payloads with their chunk's capture and time, and the parsed meta.id."""
    chunks = unique_chunks(read_sse_chunks(spark, data_dir))
    payloads = chunk_payloads(chunks.select("chunk_id", "capture", "received_at", "body"))
    parsed = parse_payloads(payloads, "value", fields=["meta"])
    return parsed.withColumn("meta_id", F.col("meta.id")).drop("meta")


def topic_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct meta.id values of the topic's parsed records."""
    parsed = parse_records(read_records(spark, data_dir), fields=["meta"], keep=())
    return parsed.select(F.col("meta.id").alias("meta_id")).where(F.col("meta_id").isNotNull()).distinct()


def capture_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture process and hour: payloads, those with an id, those that reached the topic."""
    # Counted by id before the join: payloads without an id, or with a common one, are one row per hour.
    captured = captured_ids(spark, data_dir).groupBy(
        "capture", truncate("received_at", 3600).alias("hour_start"), "meta_id").agg(F.count(F.lit(1)).alias("n"))
    seen = topic_ids(spark, data_dir).withColumn("_in_topic", F.lit(True))

    def total(kept: Column) -> Column:
        return F.sum(F.when(kept, F.col("n")).otherwise(0))

    out = captured.join(seen, "meta_id", "left").groupBy("capture", "hour_start").agg(
        F.sum("n").alias("payloads"),
        total(F.col("meta_id").isNotNull()).alias("with_id"),
        total(F.col("_in_topic").isNotNull()).alias("in_topic"),
    )
    return out.withColumn("missing", F.col("with_id") - F.col("in_topic"))


def capture_backfill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured events whose meta.id never reached the topic: the first captured copy of each."""
    captured = captured_ids(spark, data_dir).where(F.col("meta_id").isNotNull())
    missing = captured.join(topic_ids(spark, data_dir), "meta_id", "left_anti")
    first = F.min(F.struct("received_at", "chunk_id", "frame_no", "value")).alias("_first")
    out = missing.groupBy("meta_id").agg(first, F.count(F.lit(1)).alias("occurrences"))
    return out.select(
        "meta_id", F.col("_first.chunk_id").alias("chunk_id"), F.col("_first.frame_no").alias("frame_no"),
        F.col("_first.value").alias("value"), "occurrences",
    )


#: A captured event should reach the topic within this time of its capture.
DELIVERY_S = 3600


def first_captures(captured: DataFrame) -> DataFrame:
    """The first captured payload of each event: meta_id, received_at, chunk_id, frame_no and capture.

    Applied to parts and then to their union, it gives the same as at once.
    """
    first = F.min(F.struct("received_at", "chunk_id", "frame_no", "capture")).alias("first")
    return captured.where("meta_id is not null").groupBy("meta_id").agg(first).select("meta_id", "first.*")


def undelivered(first: DataFrame, topic: DataFrame, within_s: int = DELIVERY_S) -> DataFrame:
    """Events of ``first_captures`` without a topic record (meta_id, record_time) within ``within_s`` seconds of their capture."""
    apart = F.abs(F.unix_micros("record_time") - F.unix_micros("received_at"))
    records = topic.select(F.col("meta_id").alias("id"), "record_time")
    lost = first.join(records, (F.col("meta_id") == F.col("id")) & (apart <= within_s * MICROS), "left_anti")
    return lost.select("meta_id", F.col("received_at").alias("captured_at"), "capture", "chunk_id")


def topic_arrivals(records: DataFrame) -> DataFrame:
    """Event id and record time of the topic's records, copies once."""
    parsed = parse_records(records, fields=["meta"], keep=("timestamp",))
    return parsed.select(F.col("meta.id").alias("meta_id"), "record_time").where("meta_id is not null").distinct()


def capture_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured events that have no topic record within an hour of their capture."""
    return undelivered(first_captures(captured_ids(spark, data_dir)), topic_arrivals(read_records(spark, data_dir)))


def united_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of the topic or the captured feed once, by meta_id, with ``captured_only``.

    Its fields come from its earliest topic record or, without one, from its earliest captured payload.
    """
    fields, values = ["meta", "bot", "type", "wiki", "timestamp"], ["bot", "type", "wiki", "timestamp"]
    topic = parse_records(read_records(spark, data_dir), fields=fields).select(
        "*", F.lit(False).alias("captured_only"), F.col("record_time").alias("at"),
        F.col("partition").cast("long").alias("group"), F.col("offset").alias("place"))
    chunks = unique_chunks(read_sse_chunks(spark, data_dir)).select("chunk_id", "received_at", "body")
    captured = parse_payloads(chunk_payloads(chunks), "value", fields=fields).select(
        "*", F.lit(True).alias("captured_only"), F.col("received_at").alias("at"),
        F.col("chunk_id").alias("group"), F.col("frame_no").cast("long").alias("place"))
    order = ["captured_only", "at", "group", "place"]
    both = topic.select("meta", *values, *order).unionByName(captured.select("meta", *values, *order))
    events = both.withColumn("meta_id", F.col("meta.id")).where("meta_id is not null")
    return earliest_by_key(events, "meta_id", order, values).select("meta_id", "captured_only", *values)


def complete_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and day of event time, human events on the topic and those that only the capture has."""
    events = materialize(united_events(spark, data_dir)).where(is_human())
    days = events.withColumn("day", utc_day_of_seconds("timestamp")).dropna(subset=["wiki", "day"])
    out = days.groupBy("wiki", "day").agg(F.count_if(~F.col("captured_only")).alias("in_topic"),
                                          F.count_if("captured_only").alias("recovered"))
    return out.withColumn("missed_share", F.col("recovered") / (F.col("in_topic") + F.col("recovered")))


def united_events_job(spark: SparkSession, data_dir: str, root: str) -> str:
    """Write the united events as a table at ``root``, in the place of its last version; a re-run leaves it the same."""
    return tables.replace(united_events(spark, data_dir), root)


def publish_backfill(spark: SparkSession, data_dir: str, target: str, fmt: str = "kafka",
                     topic: str = "changes", **kafka: str) -> DataFrame:
    """Publish every recovered payload to the topic with no key and return what
    was published. ``fmt='parquet'`` appends ``key, value, topic`` rows under
    the folder ``target`` instead of a broker."""
    recovered = capture_backfill_missing(spark, data_dir)
    publish_batch(recovered, target, topic, fmt, **kafka)
    return recovered
