"""Removal of long passages that occur more than once, byte for byte, anywhere in the corpus.

A suffix array with its longest-previous-factor values would tell, for each
position, how long a text starting there also starts elsewhere. Only whether
that length reaches the threshold matters, and then suffixes count as equal once
their first ``length`` bytes are: each such run of the suffix order is a group,
whose smallest and largest positions are the previous and next smaller positions
of all its members. Grouping by a hash of those bytes therefore gives the answer
of the array without sorting every suffix of the corpus.

To keep even that small, each window of ``length`` bytes is named by the
``length / 2``-byte string with the smallest hash inside it, its anchor. Equal
windows have equal anchors, and about a hundred neighbouring windows share one.
Anchors that occur once are done. Where the whole surroundings of an anchor
repeat, all its windows repeat. Otherwise its windows are compared in blocks, and
single windows only in blocks that hold an edge of a repeated passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.buffers import SpanHashes, mix, text_slices
from changelens.operators.components import materialize
from changelens.operators.scratch import setting, temporary_tables

LENGTH = 400
#: A task hashes this much text at a time; its arrays take about a hundred bytes for each byte of it.
_SLICE = 1 << 17
#: Texts go to the Python workers in batches of about this size, since each task holds a batch on both sides.
_BATCH = ("spark.sql.execution.arrow.maxBytesPerBatch", "1m")


def _stretches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of neighbouring windows with one anchor: where they start, how many, and hashes of the anchor
    (with nothing around it) and of everything the windows cover (with the anchor's place in it)."""
    half = length // 2
    for batch in batches:
        keys = batch.column("row").to_numpy()
        for first, data, offsets in text_slices(batch.column("text"), _SLICE):
            if len(data) < length:
                continue
            span = SpanHashes(data)
            grams = mix(span.fixed(half))
            # The smallest hash in each run of length - half + 1 grams; the earliest wins a tie.
            ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
            best, width, reach = ranked, 1, length - half + 1
            while width * 2 <= reach:
                best, width = np.minimum(best[:-width], best[width:]), width * 2
            if reach > width:
                best = np.minimum(best[:width - reach], best[reach - width:])
            anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
            rows = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - length + 1, 0))
            inside = np.arange(len(rows)) - np.searchsorted(rows, rows)
            starts = offsets[rows] + inside
            anchor = anchor[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])
            begin = np.flatnonzero(new)
            count = np.diff(np.r_[begin, len(starts)])
            at, anchor, rows = starts[begin], anchor[begin], rows[begin]
            around = mix(span(at, at + count + length - 1) + mix((anchor - at) * 65536 + count))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first + rows]), pa.array((at - offsets[rows]).astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array((anchor - offsets[rows]).astype(np.int32)),
                 pa.array(grams[anchor].view(np.int64)), pa.array(around.view(np.int64))],
                ["row", "at", "n", "place", "anchor", "around"])


#: Neighbouring windows that are compared at once where only part of an anchor's surroundings repeats.
BLOCK = 8


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per slice of texts: its row keys, bytes and, for each wanted run of windows, text number, start, count and anchor."""
    for batch in batches:
        keys, wanted = batch.column("row").to_numpy(), batch.column("wanted")
        for first, data, offsets in text_slices(batch.column("text"), _SLICE):
            asked = wanted.slice(first, len(offsets) - 1)
            rows = np.repeat(np.arange(len(asked)), asked.value_lengths().fill_null(0).to_numpy())
            flat = asked.flatten()
            at, n, anchor = (flat.field(name).to_numpy().astype(np.int64) for name in ("at", "n", "place"))
            yield keys[first:], SpanHashes(data), offsets, rows, at, n, anchor


def _blocks(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted windows in blocks that lie alike around every copy of the anchor, with hashes of what all windows
    of a block share (core) and of what they cover together (whole)."""
    for keys, span, offsets, rows, at, n, anchor in _wanted(batches):
        # Windows are counted by how far before the anchor they start.
        far, near = anchor - at, anchor - at - n + 1
        count = far // BLOCK - near // BLOCK + 1
        each = np.repeat(np.arange(len(rows)), count)
        block = (near // BLOCK)[each] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        last, first = np.minimum(far[each], block * BLOCK + BLOCK - 1), np.maximum(near[each], block * BLOCK)
        begin, place = offsets[rows[each]], anchor[each]
        core = span(begin + place - block * BLOCK, begin + place - block * BLOCK - BLOCK + 1 + length)
        whole = span(begin + place - last, begin + place - first + length)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[rows[each]]), pa.array((place - last).astype(np.int32)), pa.array((last - first + 1).astype(np.int32)),
             pa.array(mix(core + mix(block)).view(np.int64)), pa.array(mix(whole + mix(last * 65536 + first)).view(np.int64))],
            ["row", "at", "n", "core", "whole"])


def _windows(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each wanted window: its place and a hash of its bytes."""
    for keys, span, offsets, rows, at, n, _ in _wanted(batches):
        rows, each = np.repeat(rows, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        inside = np.repeat(at, n) + each
        hashes = mix(span(offsets[rows] + inside, offsets[rows] + inside + length))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[rows]), pa.array(inside.astype(np.int32)), pa.array(hashes.view(np.int64))], ["row", "at", "hash"])


def _cut(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the bytes of the repeated windows out of each text."""
    for batch in batches:
        sizes, removed, spans, digests, texts = [], [], [], [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            data = (text or "").encode()
            merged: list[list[int]] = []
            for a, b in sorted((r["at"], r["at"] + r["n"] + length - 1) for r in runs or ()):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            edges = [0, *(x for pair in merged for x in pair), len(data)]
            left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            sizes.append(len(data))
            removed.append(len(data) - len(left))
            spans.append(len(merged))
            digests.append(hashlib.sha256(left).hexdigest())
            texts.append(",".join(f"{a}:{b}" for a, b in merged))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


def _repeated_windows(source: DataFrame, length: int, keep_first: bool, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Runs of windows that also occur elsewhere: row, at and n (windows)."""
    stretches = save(source.where(F.octet_length("text") >= length).select("row", "text").mapInArrow(
        partial(_stretches, length), "row long, at int, n int, place int, anchor long, around long"))
    place = F.struct("row", "at")
    often = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("anchor")
    shared = save(stretches.join(often, "anchor", "left_semi"))
    groups = save(shared.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("k"), F.min(place).alias("first")))
    whole = shared.join(groups.where("k > 1").select("around", "first"), "around")
    if keep_first:
        whole = whole.where(place != F.col("first"))
    # Anchors with different surroundings: one copy of each of those is compared in smaller parts.
    mixed = groups.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    edges = shared.join(mixed, "anchor", "left_semi").join(groups.select("around", "first"), "around")
    heads = edges.where(place == F.col("first")).select("row", "at", "n", "place")

    def parts(wanted: DataFrame, cut: Callable, schema: str) -> DataFrame:
        wanted = wanted.groupBy("row").agg(F.collect_set(F.struct("at", "n", "place")).alias("wanted"))
        return save(source.select("row", "text").join(wanted, "row").dropDuplicates(["row"]).mapInArrow(partial(cut, length), schema))

    def repeated(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.count(F.lit(1)).alias("k")).where("k > 1").select(key)

    blocks = parts(heads, _blocks, "row long, at int, n int, core long, whole long")
    found = whole.select("row", "at", "n")
    # No window of a block repeats if what they share doesn't.
    compared = blocks.join(repeated(blocks, "core"), "core", "left_semi")
    if not keep_first:  # otherwise the first copy can differ from window to window
        settled = repeated(blocks, "whole").withColumn("settled", F.lit(True))
        found = found.unionByName(blocks.join(settled, "whole", "left_semi").select("row", "at", "n"))
        kinds = compared.join(settled, "whole", "left").groupBy("core", "whole").agg(
            F.min(F.struct("row", "at", "n")).alias("one"), F.max("settled").alias("settled"))
        # Blocks that repeat as a whole are compared further only where another block shares their core.
        left = kinds.where("settled is null").select("core").distinct()
        compared = kinds.join(left, "core", "left_semi").select("one.*")
    windows = parts(compared.select("row", "at", "n", F.col("at").alias("place")), _windows, "row long, at int, hash long")
    runs = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("k"), F.min(place).alias("first")).where("k > 1")
    single = windows.join(runs, "hash")
    if keep_first:
        single = single.where(place != F.col("first"))
    return found.unionByName(single.select("row", "at", F.lit(1).alias("n")))


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    ``documents`` needs doc_id and text. By default all copies go; with ``keep_first`` the one
    with the smallest (row hash, position) stays. Texts count as UTF-8 bytes, a null text as
    empty; matches never cross documents; overlapping matches count. Rows with equal id and
    text are copies of each other. Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 (of the remaining bytes) and removed (``start:end`` in bytes).
    """
    source = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    spark = documents.sparkSession
    with setting(spark, *_BATCH), temporary_tables(spark) as save:
        found = _repeated_windows(source, length, keep_first, save)
        found = found.groupBy("row").agg(F.collect_set(F.struct("at", "n")).alias("runs"))
        return materialize(source.join(found, "row", "left").select("doc_id", "text", "runs").mapInArrow(
            partial(_cut, length),
            "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed string"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated 400-byte passages cut from every document of the corpus; see remove_repeated_passages."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
