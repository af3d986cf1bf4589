"""Daily and hourly activity reports per wiki, over parsed change events.

Event time is the payload's ``timestamp`` (unix seconds); days and hours are
UTC. Human rows are those with ``bot`` false and a kept ``type``. Repeated
and re-sent records count each time unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.functions.predicates import is_bot_name, is_human, is_ip_address
from changelens.functions.timecols import event_time, representable, truncate, utc_day_of_seconds
from changelens.operators.sampling import bernoulli_by_key
from changelens.operators.sessions import gap_sessions
from changelens.operators.topk import top_k_per_group
from changelens.sources.events import parsed_events

TOP_K = 10


def _events(spark: SparkSession, data_dir: str, *fields: str, human: bool = True) -> DataFrame:
    wanted = sorted({"bot", "type", *fields})
    df = parsed_events(spark, data_dir, fields=wanted)
    return df.where(is_human()) if human else df


def _non_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day_of_seconds("timestamp"))


def _share(num: str, den: str) -> Column:
    return (F.col(num) / F.col(den)).cast("double")


def top_titles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and day, the ten pages with the most human edits and creations."""
    df = _events(spark, data_dir, "wiki", "title", "timestamp")
    df = _with_day(_non_null(df.where(F.col("type").isin("edit", "new")), "wiki", "title", "timestamp"))
    counts = df.groupBy("wiki", "day", "title").agg(F.count(F.lit(1)).alias("edits"))
    top = top_k_per_group(counts, ["wiki", "day"], [F.col("edits").desc(), F.col("title").asc()], TOP_K)
    return top.select("wiki", "day", F.col("rank").cast("int"), "title", "edits")


def top_editors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and day, the ten human users with the most change events."""
    df = _with_day(_non_null(_events(spark, data_dir, "wiki", "user", "timestamp"), "wiki", "user", "timestamp"))
    counts = df.groupBy("wiki", "day", "user").agg(F.count(F.lit(1)).alias("events"))
    top = top_k_per_group(counts, ["wiki", "day"], [F.col("events").desc(), F.col("user").asc()], TOP_K)
    return top.select("wiki", "day", F.col("rank").cast("int"), "user", "events")


def _editor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _non_null(_events(spark, data_dir, "wiki", "user", "timestamp"), "wiki", "user", "timestamp")
    return df.withColumn("hour_start", truncate(event_time("timestamp"), 3600))


def distinct_editors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct human users and events per wiki and hour of event time."""
    df = _editor_rows(spark, data_dir)
    return df.groupBy("wiki", "hour_start").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user").alias("editors")
    )


# Relative standard deviation of the HyperLogLog++ sketch behind the estimate.
APPROX_DISTINCT_RSD = 0.01


def approx_distinct_editors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct human users per wiki and hour, estimated with a HyperLogLog++ sketch.

    The sketch is merged map-side, so the shuffle carries one fixed-size
    sketch per group and task instead of the users themselves.
    """
    df = _editor_rows(spark, data_dir)
    return df.groupBy("wiki", "hour_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user", APPROX_DISTINCT_RSD).cast("long").alias("editors_est"),
    )


def bot_share_by_wiki_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and day, the share of all parsed events flagged as bot edits."""
    df = _with_day(_non_null(_events(spark, data_dir, "wiki", "timestamp", human=False), "wiki", "timestamp", "bot"))
    out = df.groupBy("wiki", "day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("bot")).alias("bot_events")
    )
    return out.withColumn("bot_share", _share("bot_events", "events"))


def new_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages created by humans per wiki, day and namespace."""
    df = _events(spark, data_dir, "wiki", "namespace", "title", "timestamp").where(F.col("type") == "new")
    df = _with_day(_non_null(df, "wiki", "namespace", "timestamp"))
    return df.groupBy("wiki", "day", "namespace").agg(
        F.count(F.lit(1)).alias("creations"), F.countDistinct("title").alias("distinct_titles")
    )


def namespace_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events of all users per wiki, namespace, type and day."""
    df = _events(spark, data_dir, "wiki", "namespace", "timestamp", human=False)
    df = _with_day(_non_null(df, "wiki", "namespace", "type", "timestamp"))
    return df.groupBy("wiki", "namespace", "type", "day").agg(F.count(F.lit(1)).alias("events"))


def patrol_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and day, human edits and creations still awaiting patrol."""
    df = _events(spark, data_dir, "wiki", "patrolled", "timestamp").where(F.col("type").isin("edit", "new"))
    df = _with_day(_non_null(df, "wiki", "timestamp", "patrolled"))
    out = df.groupBy("wiki", "day").agg(
        F.count(F.lit(1)).alias("patrollable"), F.count_if(~F.col("patrolled")).alias("unpatrolled")
    )
    return out.withColumn("unpatrolled_share", _share("unpatrolled", "patrollable"))


def minor_edit_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and day, the share of human edits marked minor."""
    df = _events(spark, data_dir, "wiki", "minor", "timestamp").where(F.col("type") == "edit")
    df = _with_day(_non_null(df, "wiki", "timestamp"))
    out = df.groupBy("wiki", "day").agg(
        F.count(F.lit(1)).alias("edits"), F.count_if(F.coalesce(F.col("minor"), F.lit(False))).alias("minor_edits")
    )
    return out.withColumn("minor_share", _share("minor_edits", "edits"))


def _edit_deltas(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    df = _events(spark, data_dir, "wiki", "length", *fields).where(F.col("type") == "edit")
    df = df.withColumn("new_len", F.col("length.new")).withColumn("old_len", F.col("length.old"))
    df = _non_null(df, "wiki", "new_len", "old_len", *fields)
    return df.withColumn("delta", F.col("new_len") - F.col("old_len"))


def byte_change_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and human user, bytes added and removed by their edits."""
    df = _edit_deltas(spark, data_dir, "user")
    return df.groupBy("wiki", "user").agg(
        F.count(F.lit(1)).alias("edits"),
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0)).cast("long").alias("bytes_added"),
        F.coalesce(F.sum(F.when(F.col("delta") < 0, -F.col("delta"))), F.lit(0)).cast("long").alias("bytes_removed"),
        F.sum("delta").cast("long").alias("net"),
    )


def anonymous_edit_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and day, the share of human events made by users shown as IP addresses."""
    df = _with_day(_non_null(_events(spark, data_dir, "wiki", "user", "timestamp"), "wiki", "user", "timestamp"))
    out = df.groupBy("wiki", "day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_ip_address("user")).alias("anonymous_events")
    )
    return out.withColumn("anonymous_share", _share("anonymous_events", "events"))


# Accuracy of the quantile sketch: rank error at most edits / accuracy.
QUANTILE_ACCURACY = 10_000


def length_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of byte change per human edit,
    per wiki and day, from a mergeable quantile sketch."""
    df = _with_day(_edit_deltas(spark, data_dir, "timestamp"))
    q = F.percentile_approx("delta", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = df.groupBy("wiki", "day").agg(F.count(F.lit(1)).alias("edits"), q.alias("q"))
    return out.select(
        "wiki", "day", "edits",
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


# A page is heavy when it holds at least this share of its wiki's human edits.
HEAVY_SHARE = 0.01


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with at least 1% of its wiki's human edits over the whole span.

    Counts per (wiki, title) are combined map-side, so the shuffle carries one
    row per page and task; the per-wiki totals are one row per wiki and join
    back as a broadcast when small.
    """
    df = _non_null(_events(spark, data_dir, "wiki", "title").where(F.col("type") == "edit"), "wiki", "title")
    per_title = df.groupBy("wiki", "title").agg(F.count(F.lit(1)).alias("est_edits"))
    totals = per_title.groupBy("wiki").agg(F.sum("est_edits").cast("long").alias("total_edits"))
    joined = per_title.join(totals, "wiki")
    return joined.where(F.col("est_edits") >= F.lit(HEAVY_SHARE) * F.col("total_edits")).select(
        "wiki", "title", "est_edits", "total_edits"
    )


def first_seen_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and day, the number of human users seen for the first time."""
    df = _non_null(_events(spark, data_dir, "wiki", "user", "timestamp"), "wiki", "user", "timestamp")
    first = df.groupBy("wiki", "user").agg(F.min("timestamp").alias("first_ts"))
    first = first.withColumn("day", utc_day_of_seconds("first_ts"))
    return first.groupBy("wiki", "day").agg(F.count(F.lit(1)).alias("new_editors"))


def editor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the human users first seen on a wiki on a day, how many are active there on that and each later day."""
    df = _with_day(_non_null(_events(spark, data_dir, "wiki", "user", "timestamp"), "wiki", "user", "timestamp"))
    days = df.where(F.col("day").isNotNull()).groupBy("wiki", "user").agg(F.collect_set("day").alias("days"))
    active = days.select("wiki", F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = active.groupBy("wiki", "cohort_day", "day").agg(F.count(F.lit(1)).alias("active_editors"))
    # All users of a cohort are active on its first day.
    size = F.max(F.when(F.col("day") == F.col("cohort_day"), F.col("active_editors"))).over(Window.partitionBy("wiki", "cohort_day"))
    return counts.withColumn("cohort_size", size).select(
        "wiki", "cohort_day", "day", "cohort_size", "active_editors", _share("active_editors", "cohort_size").alias("retention"))


def bot_edits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki, day and flagged bot account, the number of change events."""
    df = _events(spark, data_dir, "wiki", "user", "timestamp", human=False).where(F.col("bot"))
    df = _with_day(_non_null(df, "wiki", "user", "timestamp"))
    return df.groupBy("wiki", "day", "user").agg(F.count(F.lit(1)).alias("events"))


def category_additions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki, day and category page, the number of categorization events."""
    df = _events(spark, data_dir, "wiki", "title", "timestamp", human=False).where(F.col("type") == "categorize")
    df = _with_day(_non_null(df, "wiki", "title", "timestamp"))
    return df.groupBy("wiki", "day", "title").agg(F.count(F.lit(1)).alias("events"))


def _wide(count: str) -> Column:
    """A count as a decimal, so that its square can't overflow."""
    return F.col(count).cast("decimal(18,0)")


def hourly_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wiki-hours of record time whose human events exceed the wiki's hourly mean by
    more than three population standard deviations."""
    df = _non_null(_events(spark, data_dir, "wiki"), "wiki")
    hourly = df.groupBy("wiki", truncate("record_time", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events")
    )
    # Mean and population deviation from exact integer sums: independent of
    # the order in which partial aggregates are merged.
    sums = hourly.groupBy("wiki").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("events").alias("_s1"), F.sum(_wide("events") * _wide("events")).alias("_s2")
    )
    mean = F.col("_s1") / F.col("_n")
    var = F.greatest(((F.col("_s2") * F.col("_n") - _wide("_s1") * _wide("_s1")).cast("double") / F.col("_n")) / F.col("_n"), F.lit(0.0))
    stats = sums.select("wiki", mean.alias("mean"), F.sqrt(var).alias("sd"))
    out = hourly.join(stats, "wiki")
    return out.where(F.col("events") > F.col("mean") + 3 * F.col("sd")).select(
        "wiki", "hour_start", "events", "mean", "sd"
    )


BURST_WINDOW_S = 600
BURST_MIN_EDITS = 5


def page_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with at least five human edits in one 10-minute window of event time."""
    df = _events(spark, data_dir, "wiki", "title", "user", "timestamp").where(F.col("type") == "edit")
    df = _non_null(df, "wiki", "title", "timestamp")
    start = truncate(event_time("timestamp"), BURST_WINDOW_S).alias("window_start")
    out = df.groupBy("wiki", "title", start).agg(
        F.count(F.lit(1)).alias("edits"), F.countDistinct("user").alias("editors")
    )
    return out.where(F.col("edits") >= BURST_MIN_EDITS)


def unflagged_bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts named like bots that made edits without the bot flag."""
    df = _events(spark, data_dir, "user", "wiki", human=False).where(F.col("user").isNotNull() & is_bot_name("user"))
    out = df.groupBy("user").agg(
        F.count_if(F.col("bot") == F.lit(True)).alias("flagged_events"),
        F.count_if(F.col("bot") == F.lit(False)).alias("unflagged_events"),
        F.countDistinct(F.when(F.col("bot") == F.lit(False), F.col("wiki"))).alias("unflagged_wikis"),
    )
    return out.where(F.col("unflagged_events") > 0)


LATE_S = 600
AHEAD_S = -60


def arrival_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and hour of arrival, how far record time trails event time."""
    df = _non_null(_events(spark, data_dir, "wiki", "timestamp", human=False), "wiki", "timestamp").where(
        representable("timestamp").isNotNull())
    # Lags are summed as exact microseconds, so the mean does not depend on
    # the order in which partial sums meet.
    lag_us = F.unix_micros("record_time") - F.col("timestamp") * 1_000_000
    df = df.withColumn("lag_us", lag_us).withColumn("hour_start", truncate("record_time", 3600))
    out = df.groupBy("wiki", "hour_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("lag_us").alias("_sum_us"),
        F.max("lag_us").alias("_max_us"),
        F.count_if(F.col("lag_us") > LATE_S * 1_000_000).alias("late_events"),
        F.count_if(F.col("lag_us") < AHEAD_S * 1_000_000).alias("ahead_events"),
    )
    return out.select(
        "wiki", "hour_start", "events",
        (F.col("_sum_us") / F.col("events") / 1e6).alias("avg_lag_s"),
        (F.col("_max_us") / 1e6).alias("max_lag_s"),
        "late_events", "ahead_events",
    )


SESSION_GAP_S = 1800


def user_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editing sessions of each human user per wiki, split by 30 minutes without events."""
    df = _non_null(_events(spark, data_dir, "wiki", "user", "timestamp"), "wiki", "user", "timestamp")
    sessions = gap_sessions(df, ["wiki", "user"], "timestamp", SESSION_GAP_S)
    return sessions.select(
        "wiki", "user",
        F.timestamp_seconds("session_start_s").alias("session_start"),
        F.timestamp_seconds("session_end_s").alias("session_end"),
        "events",
    )


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


def stratified_event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of human events from each wiki, one row per record.

    The draw is a hash of (partition, offset), so every wiki is sampled at the
    same rate independently of its size, and the copies of a record are
    de-duplicated only after sampling, on 1% of the rows.
    """
    df = _non_null(_events(spark, data_dir, "wiki", "user", "title"), "wiki")
    kept = bernoulli_by_key(df, ["partition", "offset"], SAMPLE_FRACTION, SAMPLE_SEED)
    return kept.dropDuplicates(["partition", "offset"]).select("partition", "offset", "wiki", "type", "user", "title")


def wiki_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki and UTC day of event time, one dashboard row: all parsed events,
    human and bot-flagged events, distinct human users, human edits and page
    creations."""
    df = _with_day(_non_null(_events(spark, data_dir, "wiki", "user", "timestamp", human=False), "wiki", "timestamp"))
    human = is_human()
    return df.groupBy("wiki", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(human).alias("human_events"),
        F.count_if(F.col("bot") == F.lit(True)).alias("bot_events"),
        F.countDistinct(F.when(human, F.col("user"))).alias("human_editors"),
        F.count_if(human & (F.col("type") == "edit")).alias("human_edits"),
        F.count_if(human & (F.col("type") == "new")).alias("human_creations"),
    )
