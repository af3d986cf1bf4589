"""Tumbling and sliding window counts on a time column.

Windows are ``[start, start + length)`` with starts at multiples of the slide
from the epoch, as in Spark's ``window()``. A sliding count can be computed
directly (each row is expanded into every window that holds it) or through
panes: rows are first counted per slide-long pane, and the pane counts are
then summed into the windows. Both give the same batch result; the pane form
expands counts instead of rows, so its cost does not grow with the row count
times the number of windows per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.functions.timecols import MICROS, truncate


def _keys(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def tumbling_counts(df: DataFrame, time_col: str, keys: Sequence[str] | str = (), size_s: int = 5,
                    weight: str | None = None) -> DataFrame:
    """Rows (or the sum of ``weight``) per epoch-aligned window of ``size_s`` seconds and key."""
    ks = _keys(keys)
    start = truncate(time_col, size_s).alias("window_start")
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    out = df.groupBy(start, *ks).agg(agg.cast("long").alias("count"))
    end = F.timestamp_micros(F.unix_micros("window_start") + size_s * MICROS)
    return out.select("window_start", end.alias("window_end"), *ks, "count")


def sliding_counts(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str] | str = (),
    length_s: int = 300,
    slide_s: int = 10,
    form: str = "panes",
) -> DataFrame:
    """Rows per sliding window and key; only windows with rows appear.

    ``form='panes'`` counts slide-long panes first (needs ``length_s`` to be a
    multiple of ``slide_s``); ``form='direct'`` uses Spark's ``window()``.
    """
    ks = _keys(keys)
    if form == "direct" or length_s % slide_s:
        w = F.window(time_col, f"{length_s} seconds", f"{slide_s} seconds")
        out = df.groupBy(w.alias("w"), *ks).agg(F.count(F.lit(1)).alias("count"))
        return out.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *ks, "count"
        )
    panes = tumbling_counts(df, time_col, ks, slide_s)
    return sum_panes(panes, ks, length_s, slide_s)


def sum_panes(panes: DataFrame, keys: Sequence[str] | str, length_s: int = 300, slide_s: int = 10,
              count_col: str = "count") -> DataFrame:
    """Sum slide-long pane counts (``window_start``, keys, count) into sliding windows."""
    ks = _keys(keys)
    per_window = length_s // slide_s
    pane_us = F.unix_micros("window_start")
    step = F.lit(slide_s * MICROS)
    first = pane_us - (per_window - 1) * slide_s * MICROS
    starts = panes.select(F.explode(F.sequence(first, pane_us, step)).alias("_start_us"), *ks, F.col(count_col))
    out = starts.groupBy("_start_us", *ks).agg(F.sum(count_col).cast("long").alias("count"))
    return out.select(
        F.timestamp_micros("_start_us").alias("window_start"),
        F.timestamp_micros(F.col("_start_us") + length_s * MICROS).alias("window_end"),
        *ks,
        "count",
    )
