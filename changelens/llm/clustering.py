"""K-means over whole-number vectors with Ptolemy's inequality sparing most distance computations.

For any four points of Euclidean space, |d(x,p) d(c,s) - d(x,s) d(c,p)| <= d(x,c) d(p,s).
With two fixed pivots p and s this bounds the distance of a vector x to a centroid c
from below by distances to pivots alone. Those of the vectors are computed once
and stored beside them; those of the centroids take no time. A vector is then
compared exactly with the centroid of the lowest bound, and further only with
centroids whose bound doesn't exceed that distance. Bounds are rounded down by more
than floating point can err, so assignments are exact, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.vectors import array_total, integer_vectors, matrix
from changelens.operators.components import materialize

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
#: Fixed pairs of pivots, taken from the first centroids.
PAIRS = 8
#: Relative rounding allowance; a chain of ten double operations errs by less than 2^-49.
_SLACK = 2.0 ** -46
#: Rows handled at a time.
_BLOCK = 4096


def _squared(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of x to the vector c."""
    apart = x - c
    return np.einsum("ij,ij->i", apart, apart)


def _roots(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances of each row of x to each of the points."""
    return np.sqrt(np.stack([_squared(x, p) for p in points], 1).astype(float)) if len(points) else np.zeros((len(x), 0))


def pivot_pairs(candidates: np.ndarray, pairs: int = PAIRS) -> np.ndarray:
    """Disjoint pairs of the candidates, the farthest apart first: pivots 0 and 1, 2 and 3 and so on."""
    apart = np.triu(_roots(candidates, candidates))
    chosen: list[int] = []
    for flat in np.argsort(-apart, axis=None, kind="stable"):
        a, b = divmod(int(flat), len(candidates))
        if len(chosen) == 2 * pairs or apart[a, b] == 0:
            break
        if a not in chosen and b not in chosen:
            chosen += [a, b]
    return candidates[chosen]


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector and centroid, a value that their distance never falls below."""
    bounds = np.zeros((len(to_pivots), len(centroids)))
    from_centroids = _roots(centroids, pivots)
    for a in range(0, len(pivots), 2):
        base = _roots(pivots[a:a + 1], pivots[a + 1:a + 2])[0, 0]
        left = to_pivots[:, a, None] * from_centroids[None, :, a + 1]
        right = to_pivots[:, a + 1, None] * from_centroids[None, :, a]
        np.maximum(bounds, (np.abs(left - right) - (left + right) * _SLACK) / base, out=bounds)
    return bounds * (1 - _SLACK)


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid, and how many distances that took."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    cluster = bounds.argmin(1)
    apart = x - centroids[cluster]
    distance = np.einsum("ij,ij->i", apart, apart)
    open_ = bounds <= (np.sqrt(distance.astype(float)) * (1 + _SLACK))[:, None]
    open_[np.arange(len(x)), cluster] = False
    for c in range(len(centroids)):
        rows = np.flatnonzero(open_[:, c])
        exact = _squared(x[rows], centroids[c])
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (c < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = c, exact[better]
    return cluster, distance, len(x) + int(open_.sum())


def _assigned(centroids: np.ndarray, pivots: np.ndarray, batch: pa.RecordBatch) -> Iterator[tuple]:
    x = matrix(batch)
    to_pivots = matrix(batch, "to_pivots")
    for a in range(0, len(x), _BLOCK):
        part = slice(a, a + _BLOCK)
        yield x[part], *nearest(x[part], to_pivots[part], centroids, pivots)


def _with_pivots(pivots: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Store each vector's distances to the pivots beside it."""
    for batch in batches:
        found = _roots(matrix(batch), pivots)
        offsets = np.arange(len(found) + 1, dtype=np.int32) * len(pivots)
        yield batch.append_column("to_pivots", pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel())))


def _sums(centroids: np.ndarray, pivots: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per cluster of one task: the sum of its vectors, their number and their squared distances."""
    k, width = centroids.shape
    total = np.zeros((k, width + 2), np.int64)
    for batch in batches:
        for x, cluster, distance, _ in _assigned(centroids, pivots, batch):
            rows = np.column_stack([x, np.ones(len(x), np.int64), distance])
            order = np.argsort(cluster, kind="stable")
            begin = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            total[cluster[order][begin]] += np.add.reduceat(rows[order], begin)
    yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.int64()))], ["part"])


def _labels(centroids: np.ndarray, pivots: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = list(_assigned(centroids, pivots, batch))
        cluster, distance = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in (1, 2))
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, pairs: int = PAIRS) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of exact k-means.

    ``embeddings`` needs vec_id and embedding. Vectors count as ``floor(256 * component)``; rows
    with a null vector, another number of dimensions, or a component that is null, NaN, infinite or at
    least 2^19 in magnitude are left out. The first centroids are the ``clusters`` vectors with the smallest
    SHA-256 of ``2:<vec_id>`` (fewer, if there are fewer vectors). A vector belongs to its nearest
    centroid, the first of equals; a centroid moves to its vectors' mean, rounded down, and an empty one stays.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia (sums of distances over
    the cluster and over all) and centroid_sha256, a digest of the final centroid. No vectors give no
    rows. A task keeps one sum per cluster and a few thousand vectors; the driver gets only the centroids.
    """
    spark = embeddings.sparkSession
    vectors = integer_vectors(embeddings.select("vec_id", "embedding")).where(F.size("x") == dimensions)
    order = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "x").limit(clusters).select("x").collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = np.array([row["x"] for row in first], np.int64)
    pivots = pivot_pairs(centroids, pairs)
    stored = materialize(vectors.mapInArrow(
        partial(_with_pivots, pivots), "vec_id long, x array<long>, to_pivots array<double>"))

    def sums() -> np.ndarray:
        return array_total(stored.mapInArrow(partial(_sums, centroids, pivots), "part array<long>")).reshape(len(centroids), -1)

    for _ in range(rounds):
        totals = sums()
        filled = totals[:, -2] > 0
        centroids[filled] = totals[filled, :-2] // totals[filled, -2:-1]
    inertia = sums()[:, -1]
    facts = [(c, int(inertia[c]), int(inertia.sum()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
             for c, centroid in enumerate(centroids.tolist())]
    # One row per centroid, so the broadcast is as small as the parameter says.
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    labels = stored.mapInArrow(partial(_labels, centroids, pivots), "vec_id long, cluster int, distance long")
    return labels.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters over all 64-dimensional vectors of the embeddings table; see cluster_vectors."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
