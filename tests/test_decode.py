"""The Spark payload decoding agrees with the plain-Python rules on every
record of the sample tables and on hand-made malformed payloads."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changelens.functions.decode import is_json_object, parse_payloads, payload_text
from changelens.schemas import EVENT_FIELDS
from tests import pyref
from tests.conftest import scale_dir

# Made-up payloads for the test: well-formed, mistyped, truncated and other
# malformed shapes.
ODD_PAYLOADS = [
    b'{"bot":false,"type":"edit"} {"a":1}',
    b'{"bot":false,"type":"edit"}],[{"a":1}',
    b'{"bot":false,"type":"edit"},{"a":1}',
    b'{"bot":false,"type":"edit"},0] {}',
    b'{"bot":false,"type":"edit"},{"end":1}] {}',
    b'{"bot":false,"type":"edit"}]',
    b'{"bot":false,"type":NaN}',
    b'{"bot":false,"type":"edit","length":{"new":tru}}',
    b'{"bot":false,"type":"edit","id":1}',
    b'{"bot":true,"type":"edit","id":2}',
    b'{"type":"edit","id":3}',
    b'{"bot":false,"id":4}',
    b'{"bot":false,"type":"142","id":5}',
    b'{"bot":false,"type":142,"id":6}',
    b'{"bot":"false","type":"new","id":7}',
    b'{"bot":false,"type":"log","id":"x"}',
    b'{"bot":false,"type":"edit"',
    b'[{"bot":false,"type":"edit","id":10}]',
    b'{"bot":false,"type":"new","id":11,"extra":1}',
    b"{}",
    b"",
    b"   ",
    b'\n {"bot":false,"type":"edit"} \r\n',
    b'{"bot":false,"type":"x"} trailing',
    b"{'bot':false}",
    b'{"id":9223372036854775807}',
    b'{"id":9223372036854775808}',
    b'{"id":1.0}',
    b'{"length":{"new":"1","old":2}}',
    b'{"length":5}',
    b'{"meta":{"offset":1,"id":7}}',
    b'{"comment":{"a":[1,"b",null]}}',
    b'{"title":"caf\xc3\xa9 \xff\xfe end"}',
    b'{"type":"a\\u00e9\\ud83d\\ude00"}',
    b"null",
    b'"text"',
    None,
]


def _check(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, value binary")
    texts = df.select("i", payload_text("value").alias("json")).where(F.col("json").isNotNull())
    lenient = parse_payloads(texts, "json", with_corrupt=True).withColumn("is_obj", is_json_object(F.col("json")))
    strict = parse_payloads(texts, "json", strict=True)
    got_l = {r["i"]: r for r in lenient.collect()}
    got_plain = {r["i"]: r for r in parse_payloads(texts, "json").collect()}
    got_s = {r["i"]: r for r in strict.collect()}
    checked = 0
    for i, v in enumerate(values):
        if v is None:
            assert i not in got_l
            continue
        text = pyref.decode(v)
        fields, corrupt = pyref.parse(text)
        row = got_l[i]
        assert row["json"] == text
        assert bool(row["corrupt"]) == corrupt, (v, row["corrupt"])
        assert bool(row["is_obj"]) == (pyref.load_object(text) is not None), v
        for name in EVENT_FIELDS:
            got = row[name].asDict() if hasattr(row[name], "asDict") else row[name]
            assert got == fields[name], (v, name, got, fields[name])
            assert got_plain[i][name] == row[name], (v, name)
        want_strict = pyref.strict(text)
        for name in EVENT_FIELDS:
            got = got_s[i][name]
            got = got.asDict() if hasattr(got, "asDict") else got
            assert got == want_strict[name], (v, name)
        checked += 1
    return checked


def test_odd_payloads(spark):
    assert _check(spark, ODD_PAYLOADS) == len(ODD_PAYLOADS) - 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_table_payloads(spark, scale):
    values = pq.read_table(f"{scale_dir(scale)}/change_records.parquet", columns=["value"]).column(0).to_pylist()
    assert _check(spark, values) == sum(v is not None for v in values)
