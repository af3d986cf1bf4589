"""Near-duplicate documents by weighted MinHash of word shingles, with exact verification.

Signatures are made by throwing darts (the scheme known as DartMinHash): each
element of a document's weighted set owns a region as wide as its weight, a
hash places the same darts in the same region for every document, and a
coordinate of the signature is the earliest dart that names it. A document
needs a fixed number of darts whatever its length, so long texts cost little
more than reading them.

Signatures are cut into bands. Documents with an equal band are first compared
with one of that band, the one that shares bands with most others, and the
weighted Jaccard similarity of their shingles is computed exactly. That settles
most bands, as their documents then belong to one class. In the others, each
document outside the band's largest class meets all documents of other classes,
so no link between two classes is missed. A sketch of 1,024 parity bits proves
most of these pairs too different (the bitmap filter for set similarity joins)
before any shingles are read. Texts with the same shingles are joined first, so
a group of copies of any size counts as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.buffers import NOT_SPACE, SpanHashes, mix, text_slices, words
from changelens.operators.components import connected_components, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 48, 8
#: About so many documents of a band meet all others in one pass; more passes follow until none is left.
_PER_PASS = 1024
_SKETCH_LONGS = 16
_STEP = np.uint64(0xD1B54A32D192ED03)
_SLICE = 1 << 20


def _elements(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of the weighted set's unit parts: the second occurrence of a shingle is another part.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    starts, ends, rows = words(data, offsets, NOT_SPACE)
    each = mix(SpanHashes(data, lower=True)(starts, ends))
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    first = np.r_[0, np.cumsum(counts)][:-1]
    place = np.arange(len(each)) - first[rows]
    shingle = np.zeros(len(each), np.uint64)
    for k in range(SHINGLE_WORDS):
        there = place + k < counts[rows]
        shingle[there] += mix(each[np.flatnonzero(there) + k] + np.uint64(k + 1))
    keep = place <= np.maximum(counts[rows] - SHINGLE_WORDS, 0)
    shingle, rows = shingle[keep], rows[keep]
    own = shingle ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    begins = np.r_[True, own[order][1:] != own[order][:-1]] if len(own) else np.zeros(0, bool)
    again = np.arange(len(own)) - np.maximum.accumulate(np.where(begins, np.arange(len(own)), 0))
    return mix(shingle[order] + again.astype(np.uint64) * _STEP), rows[order]


def dart_signatures(parts: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """One signature per row: for each coordinate, the hash of the part with the earliest dart.

    The darts of a part arrive at random times, each naming a random coordinate.
    Waiting longer, at first in inverse proportion to the set's weight, adds
    darts until every coordinate is named; what came earlier stays the same.
    """
    weight = np.bincount(rows, minlength=n_rows)
    out = np.zeros((n_rows, size), np.uint64)
    wait = size * (np.log(size) + 4) / np.maximum(weight, 1)
    open_rows = weight > 0
    while open_rows.any():
        live = open_rows[rows]
        part, row = parts[live], rows[live]
        dart, clock = part, np.zeros(len(part))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(part):
            dart = mix(dart + _STEP)
            clock = clock - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            hit = clock <= wait[row]
            part, row, dart, clock = part[hit], row[hit], dart[hit], clock[hit]
            slot = (mix(dart ^ _STEP) >> np.uint64(33)).astype(np.int64) % size
            found.append((clock, row * size + slot, part))
        when, slot, part = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(-when)
        named = np.zeros(n_rows * size, bool)
        named[slot] = True
        flat = np.zeros(n_rows * size, np.uint64)
        flat[slot[order]] = part[order]  # the last written is the earliest dart
        done = open_rows & named.reshape(n_rows, size).all(axis=1)
        out[done] = flat.reshape(n_rows, size)[done]
        open_rows &= ~done
        wait[open_rows] *= 2
    return out


def _sign(bands: int, band_rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for first, data, offsets in text_slices(batch.column("text"), _SLICE):
            parts, rows = _elements(data, offsets)
            n = len(offsets) - 1
            signature = dart_signatures(parts, rows, n, bands * band_rows).reshape(n, bands, band_rows)
            keys = np.zeros((n, bands), np.uint64)
            for k in range(band_rows):
                keys = mix(keys + signature[:, :, k] + np.uint64(k))
            keys = mix(keys + np.arange(bands, dtype=np.uint64))
            content = np.zeros(n, np.uint64)
            np.add.at(content, rows, mix(parts ^ _STEP))
            size = np.bincount(rows, minlength=n)
            sketch = np.zeros(n * _SKETCH_LONGS, np.uint64)
            bit = mix(parts + _STEP)
            np.bitwise_xor.at(sketch, rows * _SKETCH_LONGS + (bit >> np.uint64(6)).astype(np.int64) % _SKETCH_LONGS,
                              np.uint64(1) << (bit & np.uint64(63)))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, n), pa.array(content.view(np.int64)), pa.array(size.astype(np.int64)),
                 _lists(keys, n), _lists(sketch, n)],
                ["doc_id", "content", "size", "bands", "sketch"])


def _lists(values: np.ndarray, n: int) -> pa.Array:
    """The values as n lists of equal length."""
    where = np.arange(n + 1, dtype=np.int32) * (values.size // max(n, 1))
    return pa.ListArray.from_arrays(pa.array(where), pa.array(values.view(np.int64).ravel()))


def _list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for first, data, offsets in text_slices(batch.column("text"), _SLICE):
            parts, rows = _elements(data, offsets)
            n = len(offsets) - 1
            order = np.argsort(rows, kind="stable")
            where = np.r_[0, np.cumsum(np.bincount(rows, minlength=n))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, n), pa.ListArray.from_arrays(pa.array(where), pa.array((parts[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)))],
                ["doc_id", "parts"])


def _may_match(similarity: float) -> Column:
    """False only for pairs whose sketches prove that they differ in too many parts.

    Every bit that differs stands for at least one part that only one of the two has.
    """
    differing = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(_SKETCH_LONGS)), F.lit(0))
    return differing <= (F.col("size") + F.col("other_size")) * ((1 - similarity) / (1 + similarity)) + 1e-6


def _links(pairs: DataFrame, parts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (head, other) whose weighted Jaccard similarity is at least ``similarity``."""
    one = parts.select(F.col("doc_id").alias("head"), F.col("parts").alias("own"))
    two = parts.select(F.col("doc_id").alias("other"), F.col("parts").alias("others"))
    shared = F.size(F.array_intersect("own", "others"))
    return materialize(pairs.join(one, "head").join(two, "other").where(
        shared / (F.size("own") + F.size("others") - shared) >= similarity).select("head", "other"))


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS,
                           band_rows: int = BAND_ROWS) -> DataFrame:
    """Class of every document: doc_id, class_id (smallest doc_id of the class) and size in shingles.

    ``documents`` needs doc_id (unique) and text; other columns are ignored. Two documents
    belong together if a chain of pairs of at least ``similarity`` links them. Null, empty
    and blank texts are in classes of their own; a null id gives a null class.
    """
    source = documents.select("doc_id", "text")
    signed = materialize(source.mapInArrow(
        partial(_sign, bands, band_rows), "doc_id long, content long, size long, bands array<long>, sketch array<long>"))
    filled = signed.where("size > 0 and doc_id is not null")
    # One document stands for all with the same shingles.
    heads = materialize(filled.groupBy("content", "size").agg(
        F.min("doc_id").alias("head"), F.min_by(F.struct("bands", "sketch"), "doc_id").alias("of")).select(
        "content", "size", "head", "of.*"))
    waiting = heads.select("head", F.explode("bands").alias("band"))
    sizes = waiting.groupBy("band").count().where("count > 1")
    waiting = materialize(waiting.join(sizes, "band"))
    # How often others share a document's bands: the original of many altered copies has the most company.
    company = materialize(waiting.groupBy("head").agg(F.sum("count").alias("company")))
    parts = materialize(source.join(company, source["doc_id"] == company["head"], "left_semi").mapInArrow(
        _list_parts, "doc_id long, parts array<int>"))
    centres = waiting.join(company, "head").groupBy("band").agg(
        F.max_by("head", F.struct("company", -F.col("head"))).alias("other"))
    waiting = materialize(waiting.join(centres, "band").where("head != other").select("band", "head", "other"))
    links = _links(waiting.select("head", "other").distinct(), parts, similarity)
    for turn in count():
        classes = materialize(connected_components(links, "other", "head").select(F.col("node").alias("head"), "component"))
        labelled = waiting.join(classes, "head", "left").select("band", "head", F.coalesce("component", "head").alias("label"))
        # A band whose waiting documents are of one class is settled. In others, those outside the largest class meet the rest.
        split = labelled.groupBy("band", "label").count().groupBy("band").agg(
            F.max_by("label", F.struct("count", "label")).alias("main"),
            (F.sum("count") - F.max("count")).alias("outside")).where("outside > 0")
        passes = F.ceil(F.col("outside") / _PER_PASS)
        now = (F.col("label") != F.col("main")) & (F.pmod(F.xxhash64("head", "band", F.lit(turn)), passes) == 0)
        unsettled = materialize(labelled.join(split, "band").withColumn("now", now).join(
            heads.select("head", "size", "sketch"), "head").select("band", "head", "label", "now", "size", "sketch"))
        if unsettled.isEmpty():
            break
        others = unsettled.where("now").select("band", *(F.col(c).alias(f"other_{c}") for c in ("head", "label", "size", "sketch")))
        met = unsettled.join(others, "band").where("label != other_label and (not now or head < other_head)")
        pairs = met.where(_may_match(similarity)).select("head", F.col("other_head").alias("other")).distinct()
        links = links.unionByName(_links(pairs, parts, similarity))
        waiting = unsettled.where("not now")
    members = signed.join(heads.select("content", "size", "head"), ["content", "size"], "left")
    return members.join(classes, "head", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "head", "doc_id")).alias("class_id"), "size")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus; see near_duplicate_classes."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
