"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist per document only, so training first finds the word features
(whole word, beginnings, ending) that occur in toxic documents more often than
chance allows. Tokens carrying such a feature form the chain: those of toxic
training documents are labelled toxic, those of clean ones clean. The chain's
forward-backward marginals give the probability of each token; a document's
score is the probability that at least one of its tokens is toxic.

Only the model is fitted on a bounded sample of labelled rows; every text is
scored whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm import crf
from changelens.llm.buffers import LETTERS, SpanHashes, mix, text_slices, words

#: Labelled documents used to fit the model at most, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
TOXIC_FROM = 0.5
_PER_TOKEN = 4


@dataclass
class ToxicityModel:
    """features: sorted feature hashes; chain: the fitted field over their positions in that array."""

    features: np.ndarray
    chain: crf.ChainModel


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, rows and feature hashes of the words: whole, first 4 and 6 bytes, last 5 bytes, in lower case."""
    starts, ends, rows = words(data, offsets, LETTERS)
    span = SpanHashes(data, lower=True)
    cut = [(starts, ends), (starts, np.minimum(starts + 4, ends)), (starts, np.minimum(starts + 6, ends)),
           (np.maximum(ends - 5, starts), ends)]
    hashes = np.stack([mix(span(a, b) + np.uint64(k)) for k, (a, b) in enumerate(cut)], axis=1)
    return starts, ends, rows, hashes.reshape(-1, _PER_TOKEN)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice of texts: each feature with the numbers of toxic and clean documents that have it."""
    for batch in batches:
        toxic = np.asarray(batch.column("toxic").to_numpy(zero_copy_only=False), np.int64)
        for first, data, offsets in text_slices(batch.column("text")):
            _, _, rows, hashes = _tokens(data, offsets)
            flat, docs = hashes.ravel(), np.repeat(rows, _PER_TOKEN)
            order = np.lexsort((docs, flat))
            flat, docs = flat[order], docs[order]
            once = np.ones(len(flat), bool)
            once[1:] = (flat[1:] != flat[:-1]) | (docs[1:] != docs[:-1])
            found, at = np.unique(flat[once], return_inverse=True)
            bad = np.bincount(at, toxic[first + docs[once]], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [found.view(np.int64), bad, np.bincount(at, minlength=len(found)) - bad], ["feature", "bad", "good"])


def _find(features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes among the sorted features; len(features) where absent."""
    if not len(features):
        return np.zeros(hashes.shape, np.int64)
    # A small table of low bits rules out nearly all words before the exact search.
    table = np.zeros(1 << 20, bool)
    table[features & np.uint64(0xFFFFF)] = True
    out = np.full(hashes.shape, len(features))
    maybe = table[hashes & np.uint64(0xFFFFF)]
    values = hashes[maybe]
    at = np.minimum(np.searchsorted(features, values), len(features) - 1)
    out[maybe] = np.where(features[at] == values, at, len(features))
    return out


def _chain_input(features: np.ndarray, data: np.ndarray, offsets: np.ndarray):
    """The tokens that carry a feature: starts, ends, rows, feature positions and how near the previous one is."""
    starts, ends, rows, hashes = _tokens(data, offsets)
    ids = _find(features, hashes)
    hit = np.flatnonzero((ids < len(features)).any(axis=1))
    gaps = np.diff(hit, prepend=hit[:1])
    kinds = np.digitize(gaps, [2, 11])
    return starts[hit], ends[hit], rows[hit], ids[hit], kinds


def _collect_tokens(features: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = np.asarray(batch.column("toxic").to_numpy(zero_copy_only=False), np.int64)
        keys = np.asarray(batch.column("doc_id").to_numpy(zero_copy_only=False), np.int64)
        for first, data, offsets in text_slices(batch.column("text")):
            starts, _, rows, ids, kinds = _chain_input(features, data, offsets)
            columns = [keys[first + rows], starts - offsets[rows], kinds.astype(np.int64), toxic[first + rows], *ids.T]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(c)) for c in columns],
                ["doc_id", "at", "kind", "toxic", *(f"f{k}" for k in range(_PER_TOKEN))])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from the labelled documents: at most about ``max_rows`` of them, chosen by a hash of the id.

    ``documents`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1).
    Rows without an id, a text or a label are not used; repeated texts count
    once. Without labelled rows of both kinds the model finds nothing toxic.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long"))
    share = min(1.0, max_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    rows = documents.where("text is not null").select("doc_id", "text").join(known, "doc_id")
    rows = rows.groupBy(F.xxhash64("text").alias("same")).agg(
        F.min_by(F.struct("doc_id", "text", "toxic"), "doc_id").alias("row")).select("row.*")
    counts = rows.mapInArrow(_count_features, "feature long, bad long, good long").groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    nothing = ToxicityModel(np.zeros(0, np.uint64), crf.ChainModel(np.zeros((1, 2)), np.zeros((3, 2, 2))))
    if len(totals) < 2:
        return nothing
    usual = totals[1] / (totals[0] + totals[1])
    n = F.col("bad") + F.col("good")
    # Log-likelihood gain of the feature's own toxic share over the usual share.
    gain = F.col("bad") * F.log(F.col("bad") / n / usual) + F.when(
        F.col("good") > 0, F.col("good") * F.log(F.col("good") / n / (1 - usual))).otherwise(0.0)
    table = counts.where("bad >= 3").withColumn("n", n).where(F.col("bad") / n > max(usual, 0.8)).withColumn("gain", gain)
    found = table.orderBy(F.desc("gain"), "feature").limit(MAX_TRAINING_ROWS).toPandas()
    # How many features are as frequent tells how large a gain chance alone gives.
    frequent = counts.groupBy(F.least(F.col("bad") + F.col("good"), F.lit(1000)).alias("n")).count().toPandas()
    tried = np.zeros(1002)
    tried[frequent["n"].to_numpy()] = frequent["count"]
    tried = tried[::-1].cumsum()[::-1]
    real = found["gain"].to_numpy() > np.log(np.maximum(tried[np.minimum(found["n"].to_numpy(), 1000)], 1)) + 0.7
    features = np.sort(found["feature"].to_numpy()[real].astype(np.int64).view(np.uint64))
    if not len(features):
        return nothing
    schema = "doc_id long, at long, kind long, toxic long, " + ", ".join(f"f{k} long" for k in range(_PER_TOKEN))
    tokens = rows.mapInArrow(partial(_collect_tokens, features), schema).toPandas().sort_values(["doc_id", "at"])
    chain = crf.fit(tokens["doc_id"].to_numpy(), tokens[[f"f{k}" for k in range(_PER_TOKEN)]].to_numpy(),
                    tokens["kind"].to_numpy(), tokens["toxic"].to_numpy(), len(features), 2, 3)
    return ToxicityModel(features, chain)


def _judge(model: ToxicityModel, column: pa.Array) -> pa.Array:
    scores, spans = np.zeros(len(column)), np.full(len(column), "", object)
    for first, data, offsets in text_slices(column):
        starts, ends, rows, ids, kinds = _chain_input(model.features, data, offsets)
        if not len(rows):
            continue
        toxic = model.chain.marginals(rows, ids, kinds)[:, 1]
        clean = np.bincount(rows, np.log1p(-np.minimum(toxic, 1 - 1e-9)), len(offsets) - 1)
        scores[first:first + len(clean)] = 1 - np.exp(clean)
        shown = np.flatnonzero(toxic >= TOXIC_FROM)
        chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        base = chars[offsets[rows[shown]]]
        begin, end = chars[starts[shown]] - base, chars[ends[shown]] - base
        for row, a, b in zip(rows[shown] + first, begin, end, strict=True):
            spans[row] += f"{',' if spans[row] else ''}{a}:{b}"
    return pa.StructArray.from_arrays([pa.array(scores), pa.array(spans, pa.string())], ["score", "spans"])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of score (0 to 1) and the toxic words' spans, ``start:end`` in characters, comma-joined.

    A null or empty text scores 0 and has no spans.
    """
    @F.arrow_udf("score double, spans string")
    def judge(column: pa.Array) -> pa.Array:
        return _judge(model, column)

    return judge(text)


def in_holdout(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of the id, kept out of training. A null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, from a model fitted on the labelled documents outside the held-out fifth.

    One row per document: doc_id, held_out, score, predicted (1 from 0.5 on) and
    the spans of its toxic words.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~in_holdout(F.col("doc_id")))
    model = fit_toxicity(documents, labels)
    judged = documents.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"),
                              toxicity(F.col("text"), model).alias("judged"))
    return judged.select("doc_id", "held_out", "judged.score",
                         (F.col("judged.score") >= TOXIC_FROM).cast("int").alias("predicted"), "judged.spans")
