"""Operators and the laws the window reports promise."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from changelens.functions.decode import flatten_event, parse_events, parse_payloads
from changelens.functions.predicates import exclude_bots, exclude_types, is_human
from changelens.operators.components import materialize
from changelens.operators.scratch import temporary_tables
from changelens.operators.windows import sliding_counts, tumbling_counts
from changelens.plans import type_counts
from changelens.sources.events import parsed_events
from changelens.sources.inference import infer_batch, schema_report
from changelens.streaming.sinks import write_jdbc
from tests.conftest import scale_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_sliding_counts_sum_to_thirty_times_human_rows(spark, scale):
    data_dir = scale_dir(scale)
    human = parsed_events(spark, data_dir, fields=["bot", "type"]).where(is_human()).count()
    by_type = type_counts.count_by_type(spark, data_dir).agg(F.sum("count")).first()[0]
    sliding = type_counts.human_type_counts_sliding(spark, data_dir).agg(F.sum("count")).first()[0]
    assert by_type == human
    assert sliding == 30 * human


@pytest.mark.parametrize("scale", SCALES)
def test_sixty_batches_sum_to_a_sliding_window(spark, scale):
    data_dir = scale_dir(scale)
    batches = type_counts.tumbling_type_counts(spark, data_dir)
    summed = sliding_counts(batches.withColumnRenamed("window_start", "t"), "t", ["type"])
    # Sum batch counts instead of counting batch rows.
    us = F.unix_micros("window_start")
    starts = F.explode(F.sequence(us - us % 10_000_000 - 290_000_000, us - us % 10_000_000, F.lit(10_000_000)))
    expanded = batches.select(starts.alias("s"), "type", "count")
    summed = expanded.groupBy("s", "type").agg(F.sum("count").alias("count"))
    got = Counter((r["s"], r["type"], r["count"]) for r in summed.collect())
    sliding = type_counts.human_type_counts_sliding(spark, data_dir)
    want = Counter((int(r["window_start"].timestamp() * 1_000_000), r["type"], r["count"]) for r in sliding.collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_direct_and_pane_forms_agree(spark, scale):
    human = parsed_events(spark, scale_dir(scale), fields=["bot", "type"]).where(is_human())
    direct = sliding_counts(human, "record_time", ["type"], form="direct")
    panes = sliding_counts(human, "record_time", ["type"], form="panes")
    assert Counter(tuple(r) for r in direct.collect()) == Counter(tuple(r) for r in panes.collect())


def test_results_do_not_depend_on_input_partitioning(spark):
    human = parsed_events(spark, scale_dir("odd"), fields=["bot", "type"]).where(is_human())
    one = sliding_counts(human.coalesce(1), "record_time", ["type"])
    many = sliding_counts(human.repartition(13), "record_time", ["type"])
    assert Counter(tuple(r) for r in one.collect()) == Counter(tuple(r) for r in many.collect())


def test_window_edges(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(seconds=s), t) for s, t in [(0, "edit"), (9, "edit"), (10, "edit"), (299, "edit"),
                                                             (300, "edit"), (12, "new")]]
    df = spark.createDataFrame(rows, "t timestamp, type string")
    out = sliding_counts(df, "t", ["type"])
    assert out.count() == 90
    tumbling = tumbling_counts(df, "t", ["type"], 5)
    assert sorted((int(r.window_start.timestamp() - start.timestamp()), r.type, r["count"]) for r in tumbling.collect()) == [
        (0, "edit", 1), (5, "edit", 1), (10, "edit", 1), (10, "new", 1), (295, "edit", 1), (300, "edit", 1)]


def test_parse_keeps_rows_and_flattens(spark):
    texts = spark.read.parquet(f"{scale_dir('odd')}/change_records.parquet").select(
        F.col("value").cast("string").alias("value"))
    nested = parse_events(texts)
    flat = flatten_event(nested).drop("value")
    assert nested.count() == texts.count()
    want = parse_payloads(texts, "value").drop("value")
    assert flat.columns == want.columns
    assert Counter(tuple(r) for r in flat.collect()) == Counter(tuple(r) for r in want.collect())


def test_exclude_bots_and_types(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([("false", "edit"), ("true", "edit"), (None, "edit"), ("false", "142"),
                                ("false", None), ("maybe", "new"), ("false", "Edit")], "bot string, type string")
    kept = exclude_types(exclude_bots(df)).collect()
    assert sorted((r.bot, r.type) for r in kept) == [("false", "Edit"), ("false", "edit")]


def test_schema_report(spark):
    df = spark.createDataFrame([('{"bot":false,"type":"edit","length":{"new":1}}',)], "value string")
    report = {r.field: r.data_type for r in schema_report(infer_batch(spark, df)).collect()}
    assert report == {"bot": "boolean", "length": "struct<new:bigint>", "type": "string"}


def test_write_jdbc_appends(spark):
    url = f"jdbc:derby:memory:w{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([("edit", 1)], "type string, count long")
    write_jdbc(df, url, "counts", props, "type VARCHAR(32)")
    write_jdbc(df, url, "counts", props)
    assert spark.read.jdbc(url, "counts", properties=props).count() == 2


def test_gap_sessions_join_at_exactly_the_gap(spark):
    from changelens.operators.sessions import gap_sessions

    # Made-up times for the test: 1800 s apart joins, 1801 s apart splits.
    df = spark.createDataFrame([("u", t) for t in (0, 1800, 5000, 6801, 6801)], "user string, t long")
    got = sorted(tuple(r) for r in gap_sessions(df, ["user"], "t", 1800).collect())
    assert got == [("u", 0, 1800, 2), ("u", 5000, 5000, 1), ("u", 6801, 6801, 2)]


def test_written_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f for folder in disk.localDirs() for f in Path(folder.getPath()).rglob("shuffle_*")}

    counts, before = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), shuffled()
    with temporary_tables(spark) as save:
        save(counts)
    materialize(counts)
    assert shuffled() <= before
