"""Embedding vectors as whole numbers, and sums of arrays over a table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each component is multiplied by SCALE and rounded down.
SCALE = 256
#: Components must be smaller than this, so that squared distances of thousands of dimensions fit 64 bits.
LIMIT = float(1 << 19)


def integer_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows with a usable vector, as ``x`` (array of longs) beside the other columns.

    A vector is usable if it is neither null nor empty and all its components are
    numbers below 2^19 in magnitude; null, NaN and infinite ones are not.
    """
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LIMIT)) & (F.size(column) > 0)
    x = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE))
    return embeddings.where(usable).select(*[c for c in embeddings.columns if c not in (column, "x")], x.alias("x"))


def matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """A column of equally long arrays as one row per vector."""
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1) if batch.num_rows else values.reshape(0, 0)


def array_total(parts: DataFrame, column: str = "part") -> np.ndarray:
    """The sum, place by place, of all arrays in a column. Only the one total comes to the driver."""
    places = parts.select(F.posexplode(column).alias("place", "value"))
    total = places.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    return np.array([row["value"] for row in total])
