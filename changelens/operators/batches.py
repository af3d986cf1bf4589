"""Per-batch logic of the original windowed counter: infer the batch's schema,
skip a batch that lacks the fields the count needs, count non-bot events
per type, and shape the result as (type, count)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.functions.predicates import DEFAULT_EXCLUDED_TYPES
from changelens.schemas import TYPE_COUNT_SCHEMA

REQUIRED_FIELDS = ("bot", "type")


def shape_counts(df: DataFrame, key: str = "type", n: str = "count") -> DataFrame:
    """Counts shaped as (type STRING, count BIGINT)."""
    return df.select(F.col(key).cast("string").alias("type"), F.col(n).cast("long").alias("count"))


def empty_counts(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], TYPE_COUNT_SCHEMA)


def require_fields(df: DataFrame, fields: Iterable[str] = REQUIRED_FIELDS) -> bool:
    """True when the batch's (inferred) columns include every required field."""
    return all(f in df.columns for f in fields)


def inferred_batch_counts(batch: DataFrame, excluded: Iterable[str] = DEFAULT_EXCLUDED_TYPES) -> DataFrame:
    """Non-bot events per type of one batch parsed with its inferred schema.

    A batch without a ``bot`` or ``type`` column yields an empty typed result
    instead of failing. ``bot`` is compared through a safe cast, so a string
    "false" counts as false and an unparsable value as unknown.
    """
    if not require_fields(batch):
        return empty_counts(batch)
    human = (F.col("bot").cast("string").try_cast("boolean") == F.lit(False)) & F.col("type").isNotNull() & (
        ~F.col("type").cast("string").isin(list(excluded))
    )
    counts = batch.where(human).groupBy(F.col("type").cast("string").alias("type")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return shape_counts(counts)
