"""Physical-plan properties the reports rely on at scale."""

from __future__ import annotations

import re

import pytest

from changelens.reports import REPORTS
from tests.conftest import scale_dir

# Reports that write tables or train models while being planned.
SIDE_EFFECTS = {"raw_record_archive", "user_coedit_components", "bot_flag_classifier", "revision_chains", "editor_page_influence"}


def _plan(spark, name):
    df = REPORTS[name](spark, scale_dir("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(REPORTS) - SIDE_EFFECTS))
def test_no_nested_loops_or_python(spark, name):
    plan = _plan(spark, name)
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, (name, node)


def test_top_k_limits_before_the_shuffle(spark):
    plan = _plan(spark, "top_titles_daily").split("Initial Plan")[0]
    exchange = re.search(r"Exchange hashpartitioning\(wiki#\d+, day#\d+", plan)
    partial = re.search(r"WindowGroupLimit .*row_number\(\), 10, Partial", plan)
    assert exchange and partial
    # The tree prints parents first: the partial limit is a child of the shuffle.
    assert partial.start() > exchange.start()


@pytest.mark.parametrize("name,columns", [
    ("count_by_type", "value:binary"),
    ("human_type_counts_sliding", "value:binary,timestamp:timestamp"),
    ("partition_offset_audit", "partition:int,offset:bigint,timestamp:timestamp"),
])
def test_scans_read_only_needed_columns(spark, name, columns):
    assert f"ReadSchema: struct<{columns}>" in _plan(spark, name)


def test_out_of_order_records_shuffles_the_topic_once(spark):
    df = REPORTS["out_of_order_records"](spark, scale_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1


def test_sliding_counts_combine_before_expanding(spark):
    plan = _plan(spark, "human_type_counts_sliding")
    # The pane aggregate (partial, shuffle, final) runs below the window expansion.
    generate = plan.index("Generate explode(sequence")
    assert "partial_count" in plan[generate:]


@pytest.mark.parametrize("name", ["count_by_type", "top_editors_daily", "wiki_type_hourly_counts"])
def test_each_payload_is_parsed_once(spark, name):
    df = REPORTS[name](spark, scale_dir("sf0.001"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
