"""Wiki-level reports over time: lasting changes and a forecast of activity, and shared editors from stored sketches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.predicates import is_human
from changelens.functions.timecols import event_time, truncate, utc_day
from changelens.operators.components import materialize
from changelens.sources.events import parse_records, parsed_events
from changelens.sources.tables import read_records

HOUR_S = 3600
DAY_H = 24


def level_periods(x: np.ndarray, first_hour: int, shortest: int = DAY_H) -> list[tuple[int, int, int, float]]:
    """Split an hourly series into periods of steady level: (start, end, sum, level), hours counted from the series' start.

    ``first_hour`` is the time of day of the first value. The expected value of an hour is the mean at its time of day,
    and a period's level is its sum over its expected sum. The split maximizes the Poisson likelihood of the levels less
    a price per period that grows with the series' own variability. Found by dynamic programming.
    """
    n = len(x)
    hour = (first_hour + np.arange(n)) % DAY_H
    expected = (np.bincount(hour, x, DAY_H) / np.maximum(np.bincount(hour, minlength=DAY_H), 1))[hour]
    some = expected > 0
    spread = max(1.0, float(np.mean((x[some] - expected[some]) ** 2 / expected[some])) if some.any() else 1.0)
    price = 3 * spread * np.log(n)
    sums, means = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(expected)]

    def gain(start: np.ndarray, end: int) -> np.ndarray:
        total, mean = (sums[end] - sums[start]).astype(float), means[end] - means[start]
        return total * np.log(np.where(total > 0, total, 1) / np.where(total > 0, mean, 1))

    cost, periods, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(min(shortest, n), n + 1):
        starts = np.flatnonzero(np.isfinite(cost[:max(end - shortest, 0) + 1]))
        costs = cost[starts] + price - gain(starts, end)
        near = starts[costs <= costs.min() + 1e-9 * (1 + abs(costs.min()))]
        best = near[np.lexsort((near, periods[near]))[0]]
        cost[end], periods[end], before[end] = costs.min(), periods[best] + 1, best
    out, end = [], n
    while end:
        start = int(before[end])
        total = int(sums[end] - sums[start])
        out.append((start, end, total, float(total / (means[end] - means[start])) if total else 0.0))
        end = start
    return out[::-1]


def activity_levels(hourly: DataFrame, first: int, last: int) -> DataFrame:
    """Periods of steady activity per wiki from its pages per hour (wiki, hour, pages), hours from ``first`` to ``last``.

    Hours count from the epoch. A task holds one number per hour of one wiki, however busy that is.
    """
    def split(wiki: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros(last - first + 1, np.int64)
        x[wiki["hour"] - first] = wiki["pages"]
        rows = [(wiki["wiki"].iloc[0], first + a, first + b, total, level) for a, b, total, level in level_periods(x, first % DAY_H)]
        return pd.DataFrame(rows, columns=["wiki", "start", "end", "pages", "level"])

    periods = hourly.groupBy("wiki").applyInPandas(split, "wiki string, start long, end long, pages long, level double")
    return periods.select("wiki", F.timestamp_seconds(F.col("start") * HOUR_S).alias("period_start"),
                          F.timestamp_seconds(F.col("end") * HOUR_S).alias("period_end"), "pages", "level")


def wiki_activity_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting changes in the number of pages that humans work on per wiki, apart from the daily cycle."""
    hour = F.floor(F.unix_seconds("timestamp") / HOUR_S)
    first, last = read_records(spark, data_dir).agg(F.min(hour), F.max(hour)).first()
    events = parsed_events(spark, data_dir, fields=["bot", "type", "wiki", "title"], keep=("timestamp",)).where(is_human())
    at = F.floor(F.unix_seconds("record_time") / HOUR_S).alias("hour")
    pages = events.dropna(subset=["wiki", "title"]).select("wiki", "title", at).distinct()
    return activity_levels(pages.groupBy("wiki", "hour").agg(F.count(F.lit(1)).alias("pages")), first or 0, last or 0)


#: A day counts this much of the day after it.
FADE = 0.8


def hourly_forecast(hourly: DataFrame, first: int, last: int, fade: float = FADE) -> DataFrame:
    """Expected events per wiki for each of the 24 hours after hour ``last``: the faded mean of that time on earlier days.

    ``hourly`` has wiki, hour (from the epoch) and events; hours without a row count as 0. ``first`` is the
    first hour of the data. The last hour may be incomplete, so it isn't learned from.
    """
    ahead = F.pmod(F.col("hour") - last - 1, F.lit(DAY_H)) + last + 1
    days = (ahead - F.col("hour")) / DAY_H
    past = hourly.where(F.col("hour") < last).groupBy("wiki", ahead.alias("hour")).agg(
        F.sum(F.col("events") * F.pow(F.lit(fade), days)).alias("sum"))
    # The weights of all days with that hour, those without events among them.
    weights = [sum(fade ** ((hour - past_hour) / DAY_H) for past_hour in range(hour - DAY_H, first - 1, -DAY_H) if past_hour < last)
               for hour in range(last + 1, last + 1 + DAY_H)]
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("hour") - last - 1).cast("int"))
    hours = hourly.select("wiki").distinct().select("wiki", F.explode(F.sequence(F.lit(last + 1), F.lit(last + DAY_H))).alias("hour"))
    out = hours.withColumn("hour", F.col("hour").cast("long")).join(past, ["wiki", "hour"], "left")
    return out.select("wiki", F.timestamp_seconds(F.col("hour") * HOUR_S).alias("hour_start"),
                      F.coalesce(F.try_divide("sum", weight), F.lit(0.0)).alias("expected_events"))


def human_events_hourly(records: DataFrame) -> DataFrame:
    """Human events per wiki and hour of record time, hours counted from the epoch."""
    human = parse_records(records, fields=["bot", "type", "wiki"], keep=("timestamp",)).where(is_human() & F.col("wiki").isNotNull())
    return human.groupBy("wiki", F.floor(F.unix_seconds("record_time") / HOUR_S).alias("hour")).agg(F.count(F.lit(1)).alias("events"))


def forecast(records: DataFrame) -> DataFrame:
    """``hourly_forecast`` for the day after the latest of the records."""
    hour = F.floor(F.unix_seconds("timestamp") / HOUR_S)
    first, last = records.agg(F.min(hour), F.max(hour)).first()
    return hourly_forecast(human_events_hourly(records), first or 0, last or 0)


def wiki_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected human events per wiki for each of the 24 hours after the latest record."""
    return forecast(read_records(spark, data_dir))


#: Log2 of the entries a sketch keeps: exact up to 16,384 users, then within about 1% (one standard error).
SKETCH_LOG2 = 14


def editor_sketches(human: DataFrame) -> DataFrame:
    """One small summary of the distinct users per wiki and hour (wiki, user, event_time); summaries can be united later."""
    return human.groupBy("wiki", truncate("event_time", HOUR_S).alias("hour_start")).agg(
        F.theta_sketch_agg(F.xxhash64("user"), SKETCH_LOG2).alias("users"))


def editor_overlap(sketches: DataFrame) -> DataFrame:
    """Per day, the users of each pair of active wikis and those they share, from ``editor_sketches`` alone."""
    daily = sketches.groupBy(utc_day("hour_start").alias("day"), "wiki").agg(F.theta_union_agg("users", SKETCH_LOG2).alias("users"))
    a = daily.select("day", F.col("wiki").alias("wiki_a"), F.col("users").alias("a"))
    b = daily.select("day", F.col("wiki").alias("wiki_b"), F.col("users").alias("b"))
    return a.join(b, "day").where("wiki_a < wiki_b").select(
        "day", "wiki_a", "wiki_b", F.theta_sketch_estimate("a").alias("editors_a"), F.theta_sketch_estimate("b").alias("editors_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("editors_both"))


def wiki_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated human users that two wikis share per day, from stored hourly summaries."""
    events = parsed_events(spark, data_dir, fields=["bot", "type", "wiki", "user", "timestamp"], keep=()).where(is_human())
    human = events.select("wiki", "user", event_time("timestamp").alias("event_time")).dropna()
    return editor_overlap(materialize(editor_sketches(human)))
