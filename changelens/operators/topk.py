"""Top-k rows per group.

``row_number() <= k`` over a window is planned by Spark with a partial
window-group limit before the shuffle: each map task keeps at most ``k`` rows
per group, so a hot group sends ``k`` rows per task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered from 1.

    The order should be total (end with a unique tie-breaker) so that ranks
    are deterministic.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
