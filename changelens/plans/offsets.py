"""Audits of topic positions: offset completeness, record order, consumer
commits, lag and the records a consumer group still has to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.functions.timecols import seconds_between, truncate, utc_day
from changelens.operators.scans import prior_max, running_sum
from changelens.sources.tables import read_offset_commits, read_records
from changelens.sources.topic import join_positions

# Offsets per block of the ordered scans over a partition's records.
OFFSET_BLOCK = 1 << 20
OUT_OF_ORDER_S = 60
PROGRESS_EVERY = 100
BURST_FACTOR = 5
DEFAULT_GROUP = "type-counts"
# Offsets per block in which records meet the commits that cover them.
COMMIT_BLOCK = 4096


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: rows, distinct offsets, offset range, gaps, repeats and time span."""
    records = read_records(spark, data_dir)
    per_offset = records.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1")
    )
    out = per_offset.groupBy("partition").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_t0").alias("first_time"),
        F.max("_t1").alias("last_time"),
    )
    return out.select(
        "partition", "rows", "distinct_offsets", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        (F.col("rows") - F.col("distinct_offsets")).alias("repeated_rows"),
        "first_time", "last_time",
    )


def distinct_records(records: DataFrame, *cols: str) -> DataFrame:
    """One row per (partition, offset); rows equal in these are copies."""
    return records.select("partition", "offset", *cols).dropDuplicates(["partition", "offset"])


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose time lags more than 60 s behind an earlier record of the partition."""
    recs = read_records(spark, data_dir).select(
        "partition", "offset", "timestamp", F.floor(F.col("offset") / OFFSET_BLOCK).alias("_block")
    ).where("partition is not null and _block is not null")
    # One shuffle clusters the records by (partition, block); the copies are
    # dropped and the in-block scan runs within that clustering. As null keys are
    # gone before it, the block maxima reuse the same shuffle.
    recs = recs.repartition("partition", "_block").dropDuplicates(["partition", "_block", "offset"])
    scanned = prior_max(recs, ["partition"], "_block", "offset", "timestamp", "prior_max")
    behind = seconds_between("prior_max", "timestamp")
    out = scanned.withColumn("behind_s", behind).where(F.col("behind_s") > OUT_OF_ORDER_S)
    return out.select("partition", "offset", "timestamp", "prior_max", "behind_s")


def minute_counts(records: DataFrame) -> DataFrame:
    return records.groupBy(truncate("timestamp", 60).alias("minute_start")).agg(F.count(F.lit(1)).alias("records"))


def ingest_progress_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of records per minute of arrival and the every-100th reports it triggers."""
    minutes = minute_counts(read_records(spark, data_dir)).withColumn("_day", utc_day("minute_start"))
    scanned = running_sum(minutes, [], "_day", ["minute_start"], "records", "running_total")
    before = F.col("running_total") - F.col("records")
    reports = F.floor(F.col("running_total") / PROGRESS_EVERY) - F.floor(before / PROGRESS_EVERY)
    return scanned.select("minute_start", "records", "running_total", reports.cast("long").alias("reports"))


def burst_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of arrival with more than five times the median records per minute."""
    minutes = minute_counts(read_records(spark, data_dir))
    # One row per minute of the span: the median over all of them is a window
    # over a table bounded by the time span, not by the record count.
    median = F.median("records").over(Window.partitionBy()).cast("double")
    out = minutes.withColumn("median_records", median)
    return out.where(F.col("records") > BURST_FACTOR * F.col("median_records")).select(
        "minute_start", "records", "median_records"
    )


def _commit_order() -> list:
    return [F.col("committed_at"), F.col("commit_id")]


def rewinds(commits: DataFrame) -> DataFrame:
    w = Window.partitionBy("consumer_group", "partition").orderBy(*_commit_order())
    prev = commits.withColumn("previous_offset", F.lag("committed_offset").over(w))
    out = prev.where(F.col("committed_offset") < F.col("previous_offset"))
    return out.select(
        "commit_id", "consumer_group", "partition", "committed_offset", "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewound_by"),
    )


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards on a partition."""
    return rewinds(read_offset_commits(spark, data_dir))


def commit_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and partition: commits, repeated offsets, time span and largest gap."""
    commits = read_offset_commits(spark, data_dir)
    w = Window.partitionBy("consumer_group", "partition").orderBy(*_commit_order())
    gaps = commits.withColumn("_gap", seconds_between("committed_at", F.lag("committed_at").over(w)))
    return gaps.groupBy("consumer_group", "partition").agg(
        F.count(F.lit(1)).alias("commits"),
        (F.count(F.lit(1)) - F.countDistinct("committed_offset")).alias("repeated_offsets"),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
        F.coalesce(F.max("_gap"), F.lit(0.0)).alias("max_gap_s"),
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per group and partition, the commit with the greatest (committed_at, commit_id)."""
    latest = F.max(F.struct("committed_at", "commit_id", "committed_offset")).alias("_latest")
    out = commits.groupBy("consumer_group", "partition").agg(latest)
    return out.select(
        "consumer_group", "partition",
        F.col("_latest.committed_offset").alias("committed_offset"),
        F.col("_latest.committed_at").alias("committed_at"),
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group's latest committed position trails the end of each partition."""
    latest = latest_commits(read_offset_commits(spark, data_dir))
    ends = read_records(spark, data_dir).groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    out = latest.join(ends, "partition", "left").withColumn("end_offset", F.coalesce("end_offset", F.lit(0)))
    return out.select(
        "consumer_group", "partition", "committed_offset", "committed_at", "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def unconsumed(records: DataFrame, commits: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Records at or after the group's latest committed offset per partition."""
    positions = latest_commits(commits.where(F.col("consumer_group") == group)).select(
        "partition", F.col("committed_offset").alias("_from")
    )
    recs = join_positions(records, positions)
    recs = recs.where(F.col("_from").isNull() | (F.col("offset") >= F.col("_from")))
    return distinct_records(recs, "timestamp", "value")


def unconsumed_records(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Records the consumer group still has to read after its latest commit."""
    return unconsumed(read_records(spark, data_dir), read_offset_commits(spark, data_dir), group)


def covering_times(commits: DataFrame) -> DataFrame:
    """When offsets were first covered: consumer_group, partition, from_offset, to_offset (exclusive), done_at.

    An offset is done at the earliest commit beyond it, so later rewinds don't matter.
    """
    steps = commits.where("committed_offset > 0").groupBy("consumer_group", "partition", "committed_offset").agg(
        F.min("committed_at").alias("at"))
    of = Window.partitionBy("consumer_group", "partition")
    return steps.select(
        "consumer_group", "partition", F.coalesce(F.lag("committed_offset").over(of.orderBy("committed_offset")), F.lit(0)).alias("from_offset"),
        F.col("committed_offset").alias("to_offset"), F.min("at").over(of.orderBy(F.desc("committed_offset"))).alias("done_at"))


def processing_delays(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group and hour of arrival: records, those still pending, and the delay of the others.

    Records meet the commits within blocks of offsets, so a large partition is split.
    """
    waiting = distinct_records(records, "timestamp").select(
        "partition", "offset", "timestamp", truncate("timestamp", 3600).alias("hour_start"),
        F.floor(F.col("offset") / COMMIT_BLOCK).alias("block"))
    blocks = F.sequence(F.floor(F.col("from_offset") / COMMIT_BLOCK), F.floor((F.col("to_offset") - 1) / COMMIT_BLOCK))
    covered = covering_times(commits).withColumn("block", F.explode(blocks))
    micros = F.unix_micros("done_at") - F.unix_micros("timestamp")
    done = waiting.join(covered, ["partition", "block"]).where("offset >= from_offset and offset < to_offset").groupBy(
        "consumer_group", "hour_start").agg(
        F.count(F.lit(1)).alias("done"), (F.avg(micros) / 1e6).alias("avg_delay_s"), (F.max(micros) / 1e6).alias("max_delay_s"))
    # Every group has a row for every hour; the group names are few.
    groups = [F.lit(row[0]) for row in commits.select("consumer_group").distinct().collect()]
    totals = waiting.groupBy("hour_start").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "consumer_group", F.explode(F.array(*groups).cast("array<string>")))
    return totals.join(done, ["consumer_group", "hour_start"], "left").select(
        "consumer_group", "hour_start", "records", (F.col("records") - F.coalesce("done", F.lit(0))).alias("pending"),
        "avg_delay_s", "max_delay_s")


def processing_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long records waited until a commit of each consumer group covered them, by hour of arrival."""
    return processing_delays(read_records(spark, data_dir), read_offset_commits(spark, data_dir))
