"""Keyed merges of tables expressed as DataFrame joins and aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_by_key(existing: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` replace rows of ``existing`` with the same key; other rows of
    both stay. Identical repeated rows of ``existing`` collapse to one.

    Both inputs are read once: their union is grouped by key and each key
    keeps the row from the newer side.
    """
    ks = list(keys)
    cols = existing.columns
    values = [c for c in cols if c not in ks]
    both = existing.select(*cols, F.lit(0).alias("_side")).unionByName(new.select(*cols, F.lit(1).alias("_side")))
    picked = both.groupBy(*ks).agg(F.max_by(F.struct(*values), "_side").alias("_v"))
    return picked.select(*[F.col(c) if c in ks else F.col(f"_v.{c}").alias(c) for c in cols])


def earliest_by_key(df: DataFrame, key: str, order: Sequence[str], value_cols: Sequence[str],
                    weight: str | None = None) -> DataFrame:
    """Per key, the row first in ``order`` (its ``value_cols``) and ``copies``: the row
    count, or the sum of ``weight``. Both parts combine map-side, so the
    shuffle carries one partial row per key and task."""
    first = F.min(F.struct(*order, *value_cols)).alias("_first")
    copies = (F.sum(weight) if weight else F.count(F.lit(1))).cast("long").alias("copies")
    out = df.groupBy(key).agg(first, copies)
    return out.select(key, *[F.col(f"_first.{c}").alias(c) for c in [*order, *value_cols]], "copies")
