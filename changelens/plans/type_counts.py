"""Counts of human change events per type: whole topic, 5-second batches and
sliding 5-minute windows, on record time or on the events' own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.predicates import is_human
from changelens.functions.timecols import MICROS, event_time, truncate, utc_day
from changelens.operators.scans import prior_max
from changelens.operators.windows import sliding_counts, tumbling_counts
from changelens.sources.events import parse_records, parsed_events
from changelens.sources.tables import read_records
from changelens.sources.topic import join_positions

WINDOW_S = 300
SLIDE_S = 10
BATCH_S = 5


def human_rows(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Lenient-parsed records kept by the human filter (bot false, type kept)."""
    wanted = sorted({"bot", "type", *fields})
    return parsed_events(spark, data_dir, fields=wanted).where(is_human())


def type_counts(human: DataFrame) -> DataFrame:
    """Exact rows per type, repeats included."""
    return human.groupBy("type").agg(F.count(F.lit(1)).alias("count"))


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human change events per type over the whole topic."""
    return type_counts(human_rows(spark, data_dir))


def human_type_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human events per type over 5-minute windows sliding every 10 s on record time."""
    human = human_rows(spark, data_dir)
    return sliding_counts(human, "record_time", ["type"], WINDOW_S, SLIDE_S)


def live_type_count_history(spark: SparkSession, data_dir: str, start: str = "2024-03-07 06:00:00+00:00") -> DataFrame:
    """Count history of a job started at ``start`` on a running topic: type, count and load_dttm of each emission.

    Each partition is read from its first record stamped at or after the start. The first
    snapshots cover a window that is only partly filled.
    """
    since = F.lit(start).cast("timestamp")
    records = read_records(spark, data_dir)
    positions = records.where(F.col("timestamp") >= since).groupBy("partition").agg(F.min("offset").alias("next_offset"))
    arrived = join_positions(records, positions, "inner").where("offset >= next_offset").select(*records.columns)
    human = parse_records(arrived, fields=["bot", "type"]).where(is_human())
    counts = sliding_counts(human, "record_time", ["type"], WINDOW_S, SLIDE_S)
    return counts.where(F.col("window_end") > since).select("type", "count", F.col("window_end").alias("load_dttm"))


def tumbling_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human events per type in consecutive 5-second batches of record time."""
    human = human_rows(spark, data_dir)
    return tumbling_counts(human, "record_time", ["type"], BATCH_S)


def wiki_type_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human events per wiki and type over 5-minute windows sliding every 10 s."""
    human = human_rows(spark, data_dir, "wiki").where(F.col("wiki").isNotNull())
    return sliding_counts(human, "record_time", ["wiki", "type"], WINDOW_S, SLIDE_S)


def event_time_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 5-minute counts per type on the events' own time, late rows included."""
    human = human_rows(spark, data_dir, "timestamp").where(F.col("timestamp").isNotNull())
    timed = human.withColumn("event_time", event_time("timestamp"))
    return sliding_counts(timed, "event_time", ["type"], WINDOW_S, SLIDE_S)


def wiki_type_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human events per wiki, type and hour of event time."""
    human = human_rows(spark, data_dir, "wiki", "timestamp")
    timed = human.where(F.col("wiki").isNotNull() & F.col("timestamp").isNotNull())
    hour = truncate(event_time("timestamp"), 3600).alias("hour_start")
    return timed.groupBy("wiki", "type", hour).agg(F.count(F.lit(1)).alias("count"))


# Allowed lateness of the bounded-delay event-time counts.
LATE_DELAY_S = 600


def late_drop_counts(human: DataFrame, delay_s: int = LATE_DELAY_S, batch_s: int = BATCH_S,
                     length_s: int = WINDOW_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Event-time sliding counts as a stream with a bounded delay would keep them.

    Records arrive in ``batch_s``-second micro-batches of record time. The
    watermark used for a batch is the greatest event time of all earlier
    batches minus ``delay_s``; a row still counts in its windows that end
    after the watermark and is dropped from those that end at or before it.
    Rows are first counted per (batch, event-time pane, type), so the window
    expansion works on pane counts.
    """
    rows = human.select(truncate("record_time", batch_s).alias("batch"), "type",
                        event_time("timestamp").alias("event_time"))
    # The pane counts carry each pane's latest event time, so the batch maxima
    # come from them and the payloads are parsed once.
    panes = rows.groupBy("batch", truncate("event_time", slide_s).alias("pane"), "type").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_time").alias("_pane_max")
    )
    batches = panes.groupBy("batch").agg(F.max("_pane_max").alias("_max_et"))
    batches = batches.withColumn("_day", utc_day("batch"))
    batches = prior_max(batches, [], "_day", "batch", "_max_et", "_seen")
    watermark = F.timestamp_micros(F.unix_micros("_seen") - delay_s * MICROS)
    batches = batches.select("batch", watermark.alias("watermark"))
    panes = panes.join(batches, "batch", "left")
    per_window = length_s // slide_s
    pane_us = F.unix_micros("pane")
    starts = F.explode(F.sequence(pane_us - (per_window - 1) * slide_s * MICROS, pane_us, F.lit(slide_s * MICROS)))
    expanded = panes.select("type", "n", "watermark", starts.alias("_start_us"))
    end_us = F.col("_start_us") + length_s * MICROS
    late = F.col("watermark").isNotNull() & (end_us <= F.unix_micros("watermark"))
    out = expanded.groupBy("_start_us", "type").agg(
        F.sum(F.when(~late, F.col("n")).otherwise(0)).cast("long").alias("count"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).cast("long").alias("dropped_rows"),
    )
    return out.select(
        F.timestamp_micros("_start_us").alias("window_start"),
        F.timestamp_micros(F.col("_start_us") + length_s * MICROS).alias("window_end"),
        "type", "count", "dropped_rows",
    )


def watermark_late_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time sliding counts with a 10-minute allowed delay: per window and
    type, the rows kept and the late rows dropped by the watermark."""
    human = human_rows(spark, data_dir, "timestamp").where(F.col("timestamp").isNotNull())
    return late_drop_counts(human)
