"""Per-batch schema inference: the VARIANT aggregate agrees with Spark's JSON
reader on a batch of malformed and drifting payloads."""

from __future__ import annotations

import datetime as dt
import os


from changelens.operators.batches import inferred_batch_counts, shape_counts
from changelens.plans.quality import inferred_type_counts
from changelens.sources.inference import batch_field_types, batch_records, infer_batch
from changelens.streaming import jobs
from tests.streams import envelope, write_batch

# Made-up payloads for the test: one batch with normal, bot, missing-field,
# excluded, mistyped, truncated, array-wrapped, unknown-field and empty values.
LINES = [
    '{"bot":false,"type":"edit","id":1}',
    '{"bot":true,"type":"edit","id":2}',
    '{"type":"edit","id":3}',
    '{"bot":false,"id":4}',
    '{"bot":false,"type":"142","id":5}',
    '{"bot":false,"type":142,"id":6}',
    '{"bot":"false","type":"new","id":7}',
    '{"bot":false,"type":"log","id":"x"}',
    '{"bot":false,"type":"edit"',
    '[{"bot":false,"type":"edit","id":10}]',
    '{"bot":false,"type":"new","id":11,"extra":1}',
    "{}",
    "",
]
EXPECTED = {"edit": 2, "new": 2, "log": 1}


def _batch(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(start, line) for line in LINES], "window_start timestamp, json string")


def test_json_reader_counts(spark):
    inferred = infer_batch(spark, _batch(spark), "json")
    got = {r["type"]: r["count"] for r in inferred_batch_counts(inferred).collect()}
    assert got == EXPECTED


def test_variant_counts_match_json_reader(spark):
    counts = inferred_type_counts(batch_records(_batch(spark), "window_start"))
    assert {r["type"]: r["count"] for r in counts.collect()} == EXPECTED


def test_variant_types_match_json_reader(spark):
    inferred = infer_batch(spark, _batch(spark), "json")
    want = {f.name: f.dataType.simpleString() for f in inferred.schema.fields}
    types = batch_field_types(batch_records(_batch(spark), "window_start"), "window_start")
    got = {r.field: r.data_type for r in types.collect()}
    assert got == want


def test_missing_fields_give_empty_counts(spark):
    for lines in (["{}", ""], ['{"type":"edit"}'], ['{"bot":false}']):
        df = spark.createDataFrame([(x,) for x in lines], "json string")
        out = inferred_batch_counts(infer_batch(spark, df, "json"))
        assert out.count() == 0 and out.columns == ["type", "count"]


def test_shape_counts(spark):
    df = spark.createDataFrame([(142, 3)], "t int, n int")
    assert shape_counts(df, "t", "n").dtypes == [("type", "string"), ("count", "bigint")]


def test_inferred_counts_job(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("src", "out", "ck"))
    rows = [envelope(0, "edit", 0), envelope(1, "edit", 1), envelope(2, "new", 2, bot=True)]
    write_batch(spark, src, "b0", rows)
    jobs.inferred_counts_job(spark, src + "/*", out, ck, trigger={"availableNow": True}).awaitTermination()
    got = {r["type"]: r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {"edit": 2}
