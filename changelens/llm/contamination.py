"""Benchmark passages in documents: q-gram filtering in diagonal bands, then banded alignment.

If a benchmark item of ``m`` bytes occurs in a text with at most ``k`` edits,
the two share at least ``m - q + 1 - k * q`` substrings of ``q`` bytes (the
q-gram lemma), and those lie on neighbouring diagonals. Shared q-grams are
counted in overlapping bands of diagonals; only bands that reach the bound are
aligned. Benchmark items go to the tasks in blocks of bounded size, so a larger
benchmark means more passes, not more memory. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.buffers import SpanHashes, text_slices

Q = 16
#: Edits allowed, as a share of an item's length.
EDITS = 0.05
BLOCK_BYTES = 4 << 20
_MATCHES = "array<struct<item_id: long, start: int, end: int, edits: int>>"


class Passages:
    """Searchable q-grams of some benchmark items. Items of fewer than Q bytes are too short to search for."""

    def __init__(self, ids: list[int | None], texts: list[str | None]) -> None:
        kept = [(i, x) for i, t in zip(ids, texts, strict=True) if len(x := (t or "").encode().lower()) >= Q]
        self.ids, self.texts = [i for i, _ in kept], [np.frombuffer(x, np.uint8) for _, x in kept]
        self.sizes = np.array([len(x) for x in self.texts], np.int64)
        self.edits = np.minimum((self.sizes * EDITS).astype(np.int64), (self.sizes - Q) // Q)
        self.needed = self.sizes - Q + 1 - self.edits * Q
        grams = [SpanHashes(x).fixed(Q)[:len(x) - Q + 1] for x in self.texts]
        items = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        places = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, np.int64)
        hashes = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items, self.places = hashes[order], items[order], places[order]
        self.table = np.zeros(1 << 22, bool)
        self.table[self.hashes >> np.uint64(42)] = True

    def bands(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, band) pairs that reach the item's bound; band b covers diagonals from b to b + 2 widths."""
        at = np.flatnonzero(self.table[grams >> np.uint64(42)])
        left, right = (np.searchsorted(self.hashes, grams[at], side) for side in ("left", "right"))
        counts = right - left
        at, left, counts = at[counts > 0], left[counts > 0], counts[counts > 0]
        each = np.repeat(left - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum()) if len(at) else at
        item = self.items[each]
        band = (np.repeat(at, counts) - self.places[each]) // (self.edits[item] + 1)
        # A band and the one before it, in one number; diagonals can be negative.
        keys = np.concatenate([item * (1 << 40) + band + (1 << 39), item * (1 << 40) + band - 1 + (1 << 39)])
        keys, counts = np.unique(keys, return_counts=True)
        item = keys >> 40
        good = counts >= self.needed[item]
        return item[good], (keys[good] & ((1 << 40) - 1)) - (1 << 39)


def align(pattern: np.ndarray, text: np.ndarray, start: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn the pattern into a part of the text that begins ``start`` to ``start + width`` bytes
    in, staying on those diagonals; and where that part ends. Outside the text nothing matches."""
    padded = np.full(len(pattern) + width + 1, 256, np.int64)
    lo, hi = max(start, 0), min(start + len(padded), len(text))
    if lo < hi:
        padded[lo - start:hi - start] = text[lo:hi]
    steps = np.arange(width + 1)
    costs = np.zeros(width + 1, np.int64)
    for i, byte in enumerate(pattern):
        change = costs + (padded[i:i + width + 1] != byte)
        change[:-1] = np.minimum(change[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(change - steps) + steps
    best = int(costs.argmin())
    return int(costs[best]), start + len(pattern) + best


def _search(passages: Passages, column: pa.Array) -> pa.Array:
    found: list[dict[int, tuple[int, int, int]]] = [{} for _ in range(len(column))]
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for first, data, offsets in text_slices(column):
        data = lower[data]
        for item, band in zip(*passages.bands(SpanHashes(data).fixed(Q)), strict=True):
            pattern, edits = passages.texts[item], int(passages.edits[item])
            lo, width = int(band) * (edits + 1), 2 * (edits + 1)
            # The band may touch more than one text; each is searched alone.
            rows = range(int(np.searchsorted(offsets, lo, "right")) - 1,
                         min(int(np.searchsorted(offsets, lo + width + len(pattern), "left")), len(offsets) - 1))
            for row in rows:
                if row < 0 or offsets[row + 1] - offsets[row] < len(pattern) - edits:
                    continue
                text, near = data[offsets[row]:offsets[row + 1]], lo - int(offsets[row])
                cost, end = align(pattern, text, near - edits, width + 2 * edits)
                known = found[first + row].get(item)
                if cost <= edits and (known is None or cost < known[2]):
                    back = len(text) - end
                    _, begin = align(pattern[::-1], text[::-1], back - edits, 2 * edits)
                    found[first + row][item] = (max(len(text) - begin, 0), min(end, len(text)), cost)
                    spans = found[first + row][item]
                    chars = [int(((text[:x] & 0xC0) != 0x80).sum()) for x in spans[:2]]
                    found[first + row][item] = (*chars, cost)
    rows = [[{"item_id": passages.ids[i], "start": a, "end": b, "edits": c} for i, (a, b, c) in sorted(x.items())] for x in found]
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))
    return pa.array(rows, kind)


def _searcher(passages: Passages) -> Callable[[Column], Column]:
    @F.arrow_udf(_MATCHES)
    def search(column: pa.Array) -> pa.Array:
        return _search(passages, column)

    return search


def benchmark_matches(text: Column, benchmark: DataFrame) -> list[Column]:
    """One column per block of the benchmark: the items found in the text, with start, end (characters) and edits.

    ``benchmark`` needs item_id and text. Letters match in either case (ASCII). An item that
    occurs more than once in a text is listed at its best match. Null texts match nothing.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    columns = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        columns.append(_searcher(Passages([r["item_id"] for r in rows], [r["text"] for r in rows]))(text))
    return columns


def contaminated_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, start, end, edits. Clean documents have no row."""
    found = F.concat(*benchmark_matches(F.col("text"), benchmark))
    return documents.select("doc_id", F.explode(found).alias("m")).select("doc_id", "m.*")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    for found in benchmark_matches(F.col("text"), benchmark):
        documents = documents.where(F.size(found) == 0)
    return documents


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents of the corpus; see contaminated_passages."""
    return contaminated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                 spark.read.parquet(f"{data_dir}/benchmark.parquet"))
