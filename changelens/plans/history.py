"""Reports over the appended count history (type, count, load_dttm).

An emission is all rows sharing one ``load_dttm``: a full snapshot of the
windowed counts at that write time. Identical repeated rows come from
emissions written twice and count once unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.timecols import MICROS, truncate, utc_day
from changelens.operators.scans import previous_value, prior_max
from changelens.sources.tables import read_count_history

RUN_GAP_S = 30
WINDOW_S = 300


def distinct_history(history: DataFrame) -> DataFrame:
    return history.select("type", "count", "load_dttm").dropDuplicates()


def emissions_summary(history: DataFrame) -> DataFrame:
    copies = history.groupBy("load_dttm", "type", "count").agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("load_dttm").agg(
        F.count(F.lit(1)).alias("types"),
        F.sum("count").cast("long").alias("total_count"),
        F.sum("_n").cast("long").alias("rows"),
        (F.max("_n") > 1).alias("repeated"),
    )


def history_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per emission: types, total count, rows and whether it was written twice."""
    return emissions_summary(read_count_history(spark, data_dir))


def latest_snapshot(history: DataFrame) -> DataFrame:
    latest = history.agg(F.max("load_dttm").alias("load_dttm"))
    return distinct_history(history.join(latest, "load_dttm")).select("type", "count", "load_dttm")


def history_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent full snapshot of windowed counts per type."""
    return latest_snapshot(read_count_history(spark, data_dir))


def history_hourly_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and type: snapshots mentioning it, mean and peak window count."""
    rows = distinct_history(read_count_history(spark, data_dir))
    rows = rows.withColumn("hour_start", truncate("load_dttm", 3600))
    return rows.groupBy("hour_start", "type").agg(
        F.countDistinct("load_dttm").alias("emissions"),
        F.avg("count").alias("avg_count"),
        F.max("count").alias("max_count"),
    )


def history_daily_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, each type's share of all counted window events."""
    rows = distinct_history(read_count_history(spark, data_dir)).withColumn("day", utc_day("load_dttm"))
    per_type = rows.groupBy("day", "type").agg(F.sum("count").cast("long").alias("total"))
    per_day = per_type.groupBy("day").agg(F.sum("total").alias("_day_total"))
    out = per_type.join(per_day, "day")
    return out.select("day", "type", "total", (F.col("total") / F.col("_day_total")).cast("double").alias("share"))


def runs(history: DataFrame, gap_s: int = RUN_GAP_S, window_s: int = WINDOW_S) -> DataFrame:
    """Runs of the counting job: a new run starts where emissions pause for more than ``gap_s``.

    Each emission time learns its run's start as the latest run start at or
    before it (a running maximum, scanned per day), so runs are summarised by
    one grouping on that start, with no run numbering and no join back.
    """
    times = history.select("load_dttm").distinct().withColumn("_day", utc_day("load_dttm"))
    times = previous_value(times, [], "_day", "load_dttm", "_prev")
    gap = (F.unix_micros("load_dttm") - F.unix_micros("_prev")) > gap_s * MICROS
    starts = times.withColumn("_start_mark", F.when(F.col("_prev").isNull() | gap, F.col("load_dttm")))
    scanned = prior_max(starts, [], "_day", "load_dttm", "_start_mark", "_earlier_start")
    run_start = F.greatest(F.col("_start_mark"), F.col("_earlier_start"))
    scanned = scanned.withColumn("run_start", run_start)
    warm = F.unix_micros("load_dttm") < F.unix_micros("run_start") + window_s * MICROS
    return scanned.groupBy("run_start").agg(
        F.max("load_dttm").alias("run_end"),
        F.count(F.lit(1)).alias("emissions"),
        F.count_if(warm).alias("warmup_emissions"),
    )


def history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of the counting job, separated by stops of more than 30 seconds."""
    return runs(read_count_history(spark, data_dir))
