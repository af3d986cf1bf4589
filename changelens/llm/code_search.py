"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Vectors become codes of one bit per dimension, cut into words of 16 bits. If a
code lies within distance ``d`` of a query, one of the ``m`` words differs in at
most ``d / m`` bits. The index lists codes by each word; a query looks up its own
words, then all words one bit away, two bits away and so on, and verifies what it
finds. Once radius ``r`` is done for every word, everything nearer than
``m * (r + 1)`` has been seen, and with each further word one bit more. A query
stops when its k-th neighbour is nearer than that.

The codes are dealt into blocks of bounded size, each with an index of its own, and so
are the queries. Every block of queries meets every block of codes in a task; only
the nearest codes of each block are compared across blocks.

Equal codes are one entry of the index, with their smallest ids: a vector that
occurs a million times is looked up and verified once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.operators.components import materialize

WORD_BITS = 16
K = 10
#: Codes in a block of the index, and the most queries that are answered from it in one task.
BLOCK_CODES = 1 << 19
BLOCK_QUERIES = 1 << 15
#: Fewer queries than this don't pay for an index of their own.
FEW_QUERIES = 512
#: Codes that are looked up or compared at once.
_AT_ONCE = 1 << 18


def binary_code(vector: Column, dimensions: int) -> Column:
    """One bit per dimension, set where the value is positive, as an array of 16-bit words."""
    def word(at: int) -> Column:
        bits = (F.when(F.get(vector, at + i) > 0, 1 << i).otherwise(0) for i in range(min(WORD_BITS, dimensions - at)))
        return sum(bits, F.lit(0))

    return F.when(vector.isNotNull(), F.array(*(word(at) for at in range(0, dimensions, WORD_BITS))))


def _first(rows: DataFrame, by: str, k: int, *order: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _words(codes: pa.ChunkedArray, words: int) -> np.ndarray:
    """The codes as rows of 16-bit words, filled up to whole 64-bit numbers."""
    rows = np.zeros((len(codes), -(-words // 4) * 4), np.uint16)
    rows[:, :words] = codes.combine_chunks().flatten().to_numpy().reshape(-1, words)
    return rows


class WordIndex:
    """Codes listed by each of their words."""

    def __init__(self, rows: np.ndarray, words: int) -> None:
        self._lists = []
        for at in range(words):
            order = np.argsort(rows[:, at], kind="stable")
            starts = np.searchsorted(rows[order, at], np.arange((1 << WORD_BITS) + 1))
            self._lists.append((order, starts, rows[order].view(np.uint64)))

    def within(self, queries: np.ndarray, at: int, masks: np.ndarray, limit: np.ndarray) -> Iterator[tuple]:
        """Query, code and distance where word ``at`` differs by one of the masks and the distance is within the query's limit."""
        order, starts, codes = self._lists[at]
        whole = queries.view(np.uint64)
        step = max(_AT_ONCE // len(masks), 1)
        for first in range(0, len(queries), step):
            word = queries[first:first + step, at, None] ^ masks
            begin = starts[word]
            count = starts[word.astype(np.int64) + 1] - begin
            ends = np.cumsum(count.sum(1))
            low = 0
            while low < len(ends):
                done = ends[low - 1] if low else 0
                high = max(int(np.searchsorted(ends, done + _AT_ONCE, "right")), low + 1)
                n = count[low:high].ravel()
                place = np.arange(n.sum()) + np.repeat(begin[low:high].ravel() - np.cumsum(n) + n, n)
                query = np.repeat(np.arange(first + low, first + high), count[low:high].sum(1))
                distance = np.bitwise_count(codes[place] ^ whole[query]).sum(1, dtype=np.int32)
                near = np.flatnonzero(distance <= limit[query])
                yield query[near], order[place[near]], distance[near]
                low = high


def _nearest_in_block(words: int, k: int, asked: pa.Table, block: pa.Table) -> pa.Table:
    """The k nearest codes of a block for each query, ties by their smallest id."""
    queries, rows = _words(asked.column("code"), words), _words(block.column("code"), words)
    ids, k = block.column("id").to_numpy(), min(k, len(rows))
    index = WordIndex(rows, words)
    every = np.arange(1 << WORD_BITS, dtype=np.uint16)
    limit = np.full(len(queries), words * WORD_BITS)
    query = code = distance = np.zeros(0, np.int64)
    still = np.arange(len(queries) if k else 0)
    for radius in range(WORD_BITS + 1):
        masks = every[np.bitwise_count(every) == radius]
        for at in range(words):
            if not len(still):
                break
            found = list(index.within(queries[still], at, masks, limit[still]))
            query = np.concatenate([query, *(still[q] for q, _, _ in found)])
            code = np.concatenate([code, *(c for _, c, _ in found)])
            distance = np.concatenate([distance, *(d for _, _, d in found)])
            order = np.lexsort((code, ids[code], distance, query))
            query, code, distance = query[order], code[order], distance[order]
            new = np.ones(len(query), bool)
            new[1:] = (query[1:] != query[:-1]) | (code[1:] != code[:-1])
            query, code, distance = query[new], code[new], distance[new]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            last = rank == k - 1
            limit[query[last]] = distance[last]
            query, code, distance = query[rank < k], code[rank < k], distance[rank < k]
            full = np.bincount(query, minlength=len(queries)) == k
            still = still[~full[still] | (limit[still] > words * radius + at)]
    return pa.table({"query": asked.column("code").take(pa.array(query)), "code": block.column("code").take(pa.array(code)),
                     "id": pa.array(ids[code]), "distance": pa.array(distance.astype(np.int32))})


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = K, block_codes: int = BLOCK_CODES) -> DataFrame:
    """The k nearest vectors of every query by Hamming distance: query_id, rank, vec_id, distance.

    Both inputs need vec_id and embedding (equal lengths; missing values count as not
    positive). A vector is not its own neighbour; ties go to the smaller id. Null ids and
    vectors are neither found nor answered. Repeated rows count once.
    """
    def coded(rows: DataFrame) -> DataFrame:
        return rows.where("vec_id is not null and embedding is not null").select(
            "vec_id", binary_code(F.col("embedding"), dimensions).alias("code"))

    dimensions = max(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    words = -(-dimensions // WORD_BITS)
    # One more than asked for, as a query may find itself.
    index = materialize(_first(coded(vectors).distinct(), "code", k + 1, "vec_id").groupBy("code").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = materialize(coded(queries).distinct())
    codes = asked.select("code").distinct()
    n = codes.count()
    blocks = max(-(-index.count() // block_codes), 1)
    tasks = vectors.sparkSession.sparkContext.defaultParallelism * 2
    parts = max(-(-n // BLOCK_QUERIES), min(-(-n // FEW_QUERIES), -(-tasks // blocks)), 1)

    def dealt(rows: DataFrame, own: Column, others: Column) -> DataFrame:
        cells = rows.withColumn("own", own).withColumn("other", F.explode(others))
        return cells.withColumn("cell", F.col("own") + F.col("other")).drop("own", "other").repartition(blocks * parts, "cell").groupBy("cell")

    def number(of: int) -> Column:
        return F.pmod(F.xxhash64("code"), F.lit(of))

    left = dealt(codes, number(parts), F.sequence(F.lit(0), F.lit((blocks - 1) * parts), F.lit(parts)))
    right = dealt(index.select("code", F.get("ids", F.lit(0)).alias("id")), number(blocks) * parts, F.sequence(F.lit(0), F.lit(parts - 1)))
    near = left.cogroup(right).applyInArrow(
        partial(_nearest_in_block, words, k + 1), "query array<int>, code array<int>, id long, distance int")
    best = _first(near, "query", k + 1, "distance", "id").select("query", "code", "distance")
    answers = best.join(index, "code").select("query", "distance", F.explode("ids").alias("vec_id"))
    own = asked.select(F.col("vec_id").alias("query_id"), F.col("code").alias("query"))
    pairs = own.join(answers, "query").where("query_id != vec_id")
    return _first(pairs, "query_id", k, "distance", "vec_id").select("query_id", "rank", "vec_id", "distance")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, as binary codes, of every twentieth one by id."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_codes(vectors, vectors.where("vec_id % 20 = 0"))
