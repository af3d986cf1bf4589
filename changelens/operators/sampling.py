"""Deterministic Bernoulli sampling by key.

Each key is kept with probability ``fraction``, decided by a 64-bit hash of
the key and a seed. Copies of a record share their key and therefore their
decision, so sampling needs no de-duplication first, and a re-run (or a
recomputed task after an executor loss) keeps exactly the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_63 = float(2**63)


def key_uniform(keys: Sequence[str], seed: int = 0) -> Column:
    """A number in [0, 1) derived from the hash of the keys and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return (F.abs(h.cast("double")) / F.lit(_TWO_63)).alias("_u")


def bernoulli_by_key(df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0) -> DataFrame:
    """Rows whose key is drawn with probability ``fraction``."""
    return df.where(key_uniform(keys, seed) < F.lit(fraction))
