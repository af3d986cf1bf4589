"""The corpus pipeline on documents made up for the tests, with missing and repeated ids, repeated rows and clashing columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, run

WORDS = ["".join(random.Random(i).choices("abcdefghijklmnopqrst", k=3 + i % 6)) for i in range(900)]
BENCHMARK = " ".join(random.Random(999).choices(WORDS, k=40))
SCHEMA = "doc_id long, text string, source string"


def _text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _folder(spark, tmp_dir, rows, labels=()):
    # Extra columns named like those of the stages.
    extra = {c: F.lit(7) for c in ("size", "source_size", "target", "taken", "n", "id", "removed", "class_id")}
    spark.createDataFrame(rows, SCHEMA).withColumns(extra).coalesce(1).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir


@pytest.mark.parametrize("ids", ["unique", "none", "repeated"])
def test_stages_keep_clean_documents_and_their_ids(spark, tmp_dir, ids):
    clean = [_text(i) for i in range(12)]
    texts = [*clean, clean[0], clean[1] + " end", "start " + BENCHMARK, None, ""]
    number = {"unique": lambda i: i, "none": lambda i: None, "repeated": lambda i: i % 3}[ids]
    folder = _folder(spark, tmp_dir, [(number(i), t, "abc"[i % 3]) for i, t in enumerate(texts)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    rows = docs.collect()
    assert sorted(r["text"] for r in rows if r["text"]) == sorted(clean)
    assert all(r["doc_id"] in {number(i) for i, t in enumerate(texts) if t == r["text"]} for r in rows)
    assert all(r["size"] == 7 for r in rows)
    mixed = STAGES[-1][1](spark, docs, folder).collect()
    assert 0 < len(mixed) <= len(clean) and {r["size"] for r in mixed} == {60}
    assert len({r["text"] for r in mixed}) == len(mixed)


def test_whole_run(spark, tmp_dir):
    rows = [(i, _text(i), "abc"[i % 3]) for i in range(30)] * 2
    assert 0 < run(spark, _folder(spark, tmp_dir, rows)).count() <= 30


def test_empty_documents(spark, tmp_dir):
    assert run(spark, _folder(spark, tmp_dir, [])).count() == 0


def test_rows_get_numbers_only_where_ids_repeat(spark, tmp_dir):
    seen = []
    stage = corpus_pipeline.on_unique_ids(lambda spark, docs, folder: seen.append(docs) or docs)
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "b", "s")], SCHEMA)
    assert sorted(map(str, stage(spark, docs, "").collect())) == sorted(map(str, docs.collect()))
    assert seen[0].select("doc_id").distinct().count() == 3
    assert stage(spark, docs.limit(1), "").count() == 1 and seen[1].columns == docs.columns
