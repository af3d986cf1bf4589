"""Language of web pages by Bayesian fusion of text, declared markup language, address and host.

The text gives a likelihood per language from hashed byte trigrams, counted on a
bounded sample of labelled documents. The other evidence is learned from the
pages themselves, by grouped sums over all of them: how often pages of each
language declare a given code, and which languages a host has. A host with few
pages borrows from its domain, the domain from its address suffix and the suffix
from the whole corpus. A page's own text is taken out of the sums it is judged by.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.buffers import text_slices
from changelens.operators.components import materialize

#: Labelled documents used to count trigrams at most, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
BUCKETS = 1 << 15
#: Pages' worth of belief that a level of addresses takes from the level above it.
BORROWED = 5.0
_MARKUP = re.compile(r"(?is)<(script|style)\b.*?(?:</\1>|\Z)|<[^<>]*>")
_DECLARED = r"(?i)<html[^<>]*\slang\s*=\s*[\"']?([a-z]{2,3})\b"


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes from each position on; letters in lower case."""
    lower = np.arange(256, dtype=np.uint32)
    lower[65:91] += 32
    x = lower[data]
    return ((x[:-2] * 0x9E3779B1 + x[1:-1] * 0x85EBCA77 + x[2:] * 0xC2B2AE3D).astype(np.uint32) >> 17) if len(x) > 2 else x[:0]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, codes = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
        totals = np.zeros((len(names), BUCKETS), np.int64)
        for first, data, offsets in text_slices(batch.column("text")):
            for row in range(len(offsets) - 1):
                totals[codes[first + row]] += np.bincount(_trigrams(data[offsets[row]:offsets[row + 1]]), minlength=BUCKETS)
        at, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[at], pa.string()), pa.array(bucket), pa.array(totals[at, bucket])], ["lang", "bucket", "n"])


def fit_languages(documents: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Language codes and their trigram log-probabilities, from at most about ``max_rows`` labelled documents.

    ``documents`` needs doc_id, text and lang; rows without text or lang are not used.
    """
    known = documents.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = chosen.select("lang", "text").mapInArrow(_count, "lang string, bucket long, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    table = np.full((len(names), BUCKETS), 0.5)
    table[np.searchsorted(names, rows["lang"]), rows["bucket"]] += rows["n"]
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def _beliefs(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log-likelihood of each page's text per language, relative to the best, beside the page's other columns."""
    for batch in batches:
        out = np.zeros((batch.num_rows, len(table)))
        texts = pa.array([_MARKUP.sub(" ", x or "") for x in batch.column("html").to_pylist()], pa.string())
        for first, data, offsets in text_slices(texts):
            grams = _trigrams(data)
            for k, weights in enumerate(table):
                sums = np.r_[0.0, np.cumsum(weights[grams])]
                ends = np.maximum(offsets[1:] - 2, offsets[:-1])
                # Trigrams overlap, so each tells a third of what three independent ones would.
                out[first:first + len(ends), k] = (sums[np.minimum(ends, len(grams))] - sums[np.minimum(offsets[:-1], len(grams))]) / 3
        out -= out.max(axis=1, keepdims=True)
        where = pa.array(np.arange(len(out) + 1, dtype=np.int32) * len(table))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), batch.column("declared"),
             pa.ListArray.from_arrays(where, pa.array(out.ravel()))], ["page_id", "url", "declared", "logs"])


def _normal(logs: Column) -> Column:
    """Probabilities from log-likelihoods whose largest is near 0."""
    powers = F.transform(logs, F.exp)
    total = F.aggregate(powers, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(powers, F.array_repeat(total, F.size(powers)), lambda x, t: x / t)


def page_languages(pages: DataFrame, documents: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Language of every page: page_id, host, declared, text_lang, lang and probability.

    ``pages`` needs page_id, url and html, ``documents`` doc_id, text and lang. A page without
    text is judged by its other evidence; a page with none gets the commonest language.
    Without labelled documents every language is null.
    """
    names, table = fit_languages(documents, max_rows)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z]+://([^/:?#]+)", 1))
    if not names:
        nothing = F.lit(None).cast("string")
        return pages.select("page_id", host.alias("host"), nothing.alias("declared"), nothing.alias("text_lang"),
                            nothing.alias("lang"), F.lit(None).cast("double").alias("probability"))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), _DECLARED, 1))
    read = pages.select("page_id", "url", "html", declared.alias("declared")).mapInArrow(
        partial(_beliefs, table), "page_id long, url string, declared string, logs array<double>")
    rows = materialize(read.select(
        "page_id", "declared", "logs", _normal(F.col("logs")).alias("own"), host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("suffix")))
    sums = F.array(*(F.sum(F.get("own", k)) for k in range(len(names))))
    hosts = materialize(rows.groupBy("host", "domain", "suffix").agg(sums.alias("host_sums"), F.count(F.lit(1)).alias("host_n")))

    def above(level: list[str], name: str) -> DataFrame:
        parts = F.array(*(F.sum(F.get("host_sums", k)) for k in range(len(names))))
        return hosts.groupBy(*level).agg(parts.alias(f"{name}_sums"), F.sum("host_n").alias(f"{name}_n"))

    def smooth(name: str, upper: Column) -> Column:
        """Share of each language at a level without the page itself, with some belief from the level above."""
        parts = F.arrays_zip(F.col(f"{name}_sums").alias("all"), F.col("own").alias("own"), upper.alias("upper"))
        return F.transform(parts, lambda p: (F.greatest(p["all"] - p["own"], F.lit(0.0)) + BORROWED * p["upper"]) / (
            F.col(f"{name}_n") - 1 + BORROWED))

    # One row per host holds its own sums and those of all levels above it.
    levels = hosts.join(above(["domain"], "domain"), "domain").join(above(["suffix"], "suffix"), "suffix").join(
        F.broadcast(above([], "all")))
    said = rows.groupBy("declared").agg(sums.alias("said_sums"))
    joined = rows.join(levels.drop("domain", "suffix"), "host").join(said, "declared")
    even = F.array_repeat(F.lit(1 / len(names)), len(names))
    for name, upper in (("all", even), ("suffix", F.col("all_p")), ("domain", F.col("suffix_p")), ("host", F.col("domain_p"))):
        joined = joined.withColumn(f"{name}_p", smooth(name, upper))
    evidence = F.arrays_zip("logs", "own", "host_p", "said_sums", "all_sums")
    total = F.transform(evidence, lambda e: e["logs"] + F.log(e["host_p"]) + F.log(
        (F.greatest(e["said_sums"] - e["own"], F.lit(0.0)) + 0.5) / (e["all_sums"] + 1.0)))
    fused = joined.withColumn("total", total).withColumn("best", F.array_max("total")).withColumn(
        "fused", _normal(F.zip_with("total", F.array_repeat("best", len(names)), lambda x, b: x - b)))
    codes = F.array(*map(F.lit, names))

    def pick(values: str) -> Column:
        return F.get(codes, (F.array_position(values, F.array_max(values)) - 1).cast("int"))

    return fused.select("page_id", "host", F.nullif("declared", F.lit("")).alias("declared"), pick("own").alias("text_lang"),
                        pick("fused").alias("lang"), F.array_max("fused").alias("probability"))


def page_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page of the corpus; see page_languages."""
    return page_languages(spark.read.parquet(f"{data_dir}/pages.parquet"), spark.read.parquet(f"{data_dir}/documents.parquet"))
