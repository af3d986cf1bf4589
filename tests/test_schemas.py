"""The schema constants agree with each other."""

from __future__ import annotations

from changelens.schemas import ENVELOPE_FIELDS, EVENT_DDL, EVENT_FIELDS, EVENT_SCHEMA, leaf_paths


def test_ddl_matches_struct(spark):
    assert spark.createDataFrame([], EVENT_DDL).schema == EVENT_SCHEMA


def test_field_lists():
    assert len(EVENT_FIELDS) == 18
    assert sum(1 for _, t in leaf_paths() if t.typeName() != "struct") == 28
    assert ENVELOPE_FIELDS == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
