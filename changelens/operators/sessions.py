"""Gap-based sessions per key on an integer time column (seconds).

A session is a maximal run of a key's times in which consecutive times differ
by at most ``gap_s``. Two times inside one epoch-aligned bucket of ``gap_s``
seconds differ by less than the gap, so they always share a session. The job
therefore first reduces rows to one (first, last, count) triple per key and
bucket, with a map-side combine, and orders only those triples per key. A key
then holds at most one row per ``gap_s`` seconds of its time span, however
many events it has, so a hot key cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_parts(df: DataFrame, keys: Sequence[str], time_s: str, gap_s: int = 1800) -> DataFrame:
    """First time, last time and number of events per key and bucket; ``join_parts`` makes sessions of them."""
    return df.groupBy(*keys, F.floor(F.col(time_s) / gap_s).alias("_bucket")).agg(
        F.min(time_s).alias("_first"), F.max(time_s).alias("_last"), F.count(F.lit(1)).alias("_n")
    )


def join_parts(parts: DataFrame, keys: Sequence[str], gap_s: int = 1800) -> DataFrame:
    """Sessions, as of ``gap_sessions``, from parts that may have been counted at different times."""
    ks = list(keys)
    per_bucket = parts.groupBy(*ks, "_bucket").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n")
    )
    w = Window.partitionBy(*ks).orderBy("_bucket")
    starts = per_bucket.withColumn("_prev_last", F.lag("_last").over(w)).withColumn(
        "_new", (F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap_s)).cast("int")
    )
    numbered = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*ks, "_session").agg(
        F.min("_first").alias("session_start_s"), F.max("_last").alias("session_end_s"),
        F.sum("_n").cast("long").alias("events"),
    ).drop("_session")


def gap_sessions(df: DataFrame, keys: Sequence[str], time_s: str, gap_s: int = 1800) -> DataFrame:
    """One row per session: keys, ``session_start_s``, ``session_end_s``, ``events``."""
    return join_parts(session_parts(df, keys, time_s, gap_s), keys, gap_s)
