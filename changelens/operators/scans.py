"""Ordered scans (previous value, running total, running maximum) without one
global sort.

A scan over a whole ordered column would put every row into one task. Here
rows are cut into blocks by a caller-supplied block key that grows with the
order (an hour of time, a range of offsets). Each block is scanned in its own
task, and only one summary row per block is scanned in order to carry values
across block edges, so the single ordered step sees blocks, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: Sequence[str], *order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)


def previous_value(df: DataFrame, keys: Sequence[str], block: str, order: str, out: str = "previous") -> DataFrame:
    """Add the ``order`` value of the preceding row (per keys) in ``order``; null for the first.

    Rows are assumed distinct in ``order`` within a key; ``block`` must be
    non-decreasing in ``order``.
    """
    ks = list(keys)
    inner = Window.partitionBy(*ks, block).orderBy(order)
    local = df.withColumn(out, F.lag(order).over(inner))
    edges = df.groupBy(*ks, block).agg(F.max(order).alias("_block_last"))
    edges = edges.withColumn("_carry", F.lag("_block_last").over(_w(ks, block))).drop("_block_last")
    joined = local.join(edges, [*ks, block], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry")


def next_value(df: DataFrame, keys: Sequence[str], block: str, order: str, out: str = "next") -> DataFrame:
    """Add the ``order`` value of the following row (per keys) in ``order``; null for the last.

    Rows are assumed distinct in ``order`` within a key; ``block`` must be
    non-decreasing in ``order``.
    """
    ks = list(keys)
    local = df.withColumn(out, F.lead(order).over(Window.partitionBy(*ks, block).orderBy(order)))
    edges = df.groupBy(*ks, block).agg(F.min(order).alias("_block_first"))
    edges = edges.withColumn("_carry", F.lead("_block_first").over(_w(ks, block))).drop("_block_first")
    joined = local.join(edges, [*ks, block], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry")


def last_before(points: DataFrame, states: DataFrame, keys: Sequence[str], at: str, block_s: int, out: str = "state") -> DataFrame:
    """As-of join: add to each point the latest state of its key from before the point's time, as a struct; null if none.

    ``at`` is a time in whole seconds in both frames. Keys are searched per block of ``block_s``
    seconds; a block without an earlier state takes the last one of the blocks before it.
    """
    ks = list(keys)
    state = F.struct(*[c for c in states.columns if c not in ks])
    block = F.floor(F.col(at) / block_s).alias("_block")
    both = states.select(*ks, at, block, state.alias(out), F.lit(None).alias("_point")).unionByName(
        points.select(*ks, at, block, F.lit(None).alias(out), F.struct(*points.columns).alias("_point")), allowMissingColumns=True)
    earlier = Window.partitionBy(*ks, "_block").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    local = both.withColumn(out, F.last(out, ignorenulls=True).over(earlier)).where("_point is not null")
    ends = both.groupBy(*ks, "_block").agg(F.max_by(out, F.when(F.col(out).isNotNull(), F.col(at))).alias("_end"))
    before = _w(ks, "_block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*ks, "_block", F.last("_end", ignorenulls=True).over(before).alias("_carry"))
    joined = local.join(ends, [*ks, "_block"], "left")
    return joined.select("_point.*", F.coalesce(out, "_carry").alias(out))


def running_sum(df: DataFrame, keys: Sequence[str], block: str, order: Sequence[str], value: str,
                out: str = "running_total") -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including this one (per keys)."""
    ks = list(keys)
    inner = Window.partitionBy(*ks, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn(out, F.sum(value).over(inner))
    totals = df.groupBy(*ks, block).agg(F.sum(value).alias("_block_total"))
    prior = F.sum("_block_total").over(_w(ks, block).rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.withColumn("_carry", F.coalesce(prior, F.lit(0))).drop("_block_total")
    joined = local.join(totals, [*ks, block], "left")
    return joined.withColumn(out, (F.col(out) + F.col("_carry")).cast("long")).drop("_carry")


def prior_max(df: DataFrame, keys: Sequence[str], block: str, order: str, value: str,
              out: str = "prior_max") -> DataFrame:
    """Add the greatest ``value`` among earlier rows in ``order`` (per keys); null for the first."""
    ks = list(keys)
    inner = Window.partitionBy(*ks, block).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn(out, F.max(value).over(inner))
    maxima = df.groupBy(*ks, block).agg(F.max(value).alias("_block_max"))
    prior = F.max("_block_max").over(_w(ks, block).rowsBetween(Window.unboundedPreceding, -1))
    maxima = maxima.withColumn("_carry", prior).drop("_block_max")
    joined = local.join(maxima, [*ks, block], "left")
    return joined.withColumn(out, F.greatest(F.col(out), F.col("_carry"))).drop("_carry")
