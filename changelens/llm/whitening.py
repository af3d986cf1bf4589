"""Whitening of embeddings: principal components by spectral divide and conquer with QDWH polar decompositions.

The polar factor of a shifted covariance matrix has eigenvalue 1 where the
covariance's exceeds the shift and -1 elsewhere, so half of (factor + identity)
projects on the upper eigenvectors. An orthonormal basis of that space and one of its
complement split the matrix into two smaller ones, and so on down to single
eigenvectors. The polar factor comes from a few QR decompositions with dynamic weights
(QDWH; Nakatsukasa and Higham, 2013).

Spark sums the covariance over all vectors. Only the matrix itself, which has one
row per dimension, is decomposed on the driver, and the few components are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.vectors import array_total, integer_vectors, matrix
from changelens.operators.scratch import temporary_tables

COMPONENTS = 4
_EPS = np.finfo(float).eps
_LONG = 1 << 63


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a regular symmetric matrix."""
    eye = np.eye(len(a))
    x = a / np.linalg.norm(a)
    low = min(1.0, 1 / np.linalg.norm(np.linalg.inv(x)))  # never above the smallest singular value
    for _ in range(30):
        g = np.cbrt(4 * (1 - low**2) / low**4)
        alpha = np.sqrt(1 + g) + np.sqrt(8 - 4 * g + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + g))) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, eye]))
        new = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:len(a)] @ q[len(a):].T
        new = (new + new.T) / 2
        low = min(1.0, low * (alpha + beta * low**2) / (1 + gamma * low**2))
        moved, x = np.linalg.norm(new - x), new
        if moved < np.cbrt(_EPS) and 1 - low < 10 * _EPS:
            break
    return x


def _shift(a: np.ndarray, mean: float, reach: float) -> float:
    """A value between the smallest and greatest eigenvalue, as far from every eigenvalue as a few trials find."""
    def nearest_eigenvalue(s: float) -> float:
        try:
            return 1 / np.linalg.norm(np.linalg.inv(a - s * np.eye(len(a))))
        except np.linalg.LinAlgError:
            return 0.0
    return max((mean + reach * t for t in np.linspace(-0.9, 0.9, 7)), key=nearest_eigenvalue)


def principal_components(v: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(v)
    rng = np.random.default_rng(0)

    def split(a: np.ndarray, basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Eigenvectors of a, whose rows stand for the columns of basis; the upper ones first."""
        m = len(a)
        mean = np.trace(a) / m
        spread = np.linalg.norm(a - mean * np.eye(m)) / np.sqrt(m)
        if m == 1 or spread <= m * _EPS * scale:
            return list(basis.T[:wanted])
        # Some eigenvalue lies at least this far above the mean, and one as far below.
        factor = polar_factor(a - _shift(a, mean, spread / np.sqrt(m - 1)) * np.eye(m))
        projector = (factor + np.eye(m)) / 2
        rank = min(max(round(np.trace(projector)), 1), m - 1)
        upper = np.linalg.qr(projector @ rng.standard_normal((m, rank)))[0]
        full = np.linalg.qr(projector @ upper, mode="complete")[0]
        found: list[np.ndarray] = []
        for part in (full[:, :rank], full[:, rank:]):
            if len(found) < wanted:
                inner = part.T @ a @ part
                found += split((inner + inner.T) / 2, basis @ part, wanted - len(found))
        return found

    if not scale:
        return np.zeros(0), np.zeros((len(v), 0))
    vectors = np.linalg.qr(np.column_stack(split(v, np.eye(len(v)), min(wanted, len(v)))))[0]
    # The sign is free; the greatest entry of each component is positive.
    vectors *= np.sign(vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])])
    values = np.einsum("ij,ik,kj->j", vectors, v, vectors)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > len(v) * _EPS * scale]
    return values[order], vectors[:, order]


def _part(total: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(kind))], ["part"])


def _sums(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(width + 1, np.int64)
    for batch in batches:
        total[0] += batch.num_rows
        total[1:] += matrix(batch).sum(0) if batch.num_rows else 0
    yield _part(total, pa.int64())


def _products(mean: np.ndarray, project: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of the centred and projected vectors of one task."""
    total = np.zeros((project.shape[1],) * 2)
    for batch in batches:
        if batch.num_rows:
            centred = (matrix(batch) - mean) @ project
            total += centred.T @ centred
    yield _part(total, pa.float64())


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The sum over dimensions of (n x - sums)^2; null where it exceeds a long."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if most * most * x.shape[1] < _LONG:
        return ((n * x - sums) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return [d if d < _LONG else None for d in exact]


def _whiten(n: int, sums: np.ndarray, project: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        x = matrix(batch)
        white = (x - sums / n) @ project
        k = project.shape[1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
             pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
             pa.array(np.repeat(np.array(_deviation(x, n, sums), object), k), pa.int64()), pa.array(white.ravel())],
            ["vec_id", "component", "deviation", "whitened"])


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates on the leading principal components, each with variance 1.

    ``embeddings`` needs vec_id and embedding. Vectors count as ``x = floor(256 * entry)``. Rows with a null
    vector or an entry that is null, NaN, infinite or at least 2^19 in magnitude are left out, and so are
    rows whose number of dimensions isn't the most common one. Mean and covariance
    are those of the different vectors, repeats counted once.

    Returns a row per vector and component, numbered from 1 by falling variance: vec_id, component,
    n (different vectors), deviation (the exact sum over dimensions of (n x - sum)^2, null beyond
    a long), whitened, explained (share of the total variance) and identity_error (how far the covariance of the
    whitened vectors is from the identity, measured over all of them). Components without variance have no rows.
    """
    spark = embeddings.sparkSession
    vectors = integer_vectors(embeddings.select("vec_id", "embedding"))
    common = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    vectors = vectors.where(F.size("x") == width)
    with temporary_tables(spark) as save:
        different = save(vectors.select("x").distinct())
        totals = array_total(different.mapInArrow(partial(_sums, width), "part array<long>"))
        n, sums = (int(totals[0]), totals[1:]) if len(totals) else (0, totals)

        def covariance(project: np.ndarray) -> np.ndarray:
            parts = different.mapInArrow(partial(_products, sums / n, project), "part array<double>")
            return array_total(parts).reshape((project.shape[1],) * 2) / n

        variance, project, error = np.zeros(0), np.zeros((width, 0)), 0.0
        if n:
            v = covariance(np.eye(width))
            variance, project = principal_components(v, components)
        if len(variance):
            project = project / np.sqrt(variance)
            error = float(np.abs(covariance(project) - np.eye(len(variance))).max())
    if not len(variance):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*[F.lit(float(share)) for share in variance / np.trace(v)])
    white = vectors.mapInArrow(partial(_whiten, n, sums, project), "vec_id long, component int, deviation long, whitened double")
    return white.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened coordinates of every vector of the embeddings table; see whiten_embeddings."""
    return whiten_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
