"""Influence, activity levels and editor overlap against small exact computations; the streams of page history and deliveries."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changelens.operators.scans import last_before
from changelens.plans import capture, influence, levels, pages, revisions
from changelens.sources.tables import read_records
from changelens.streaming import jobs
from tests import pydata
from tests.conftest import scale_dir


def _exact_influence(edits):
    weights = Counter((("user", None, u), ("page", w, t)) for w, t, u in edits)
    nodes = sorted({n for pair in weights for n in pair}, key=str)
    place = {n: i for i, n in enumerate(nodes)}
    a = np.zeros((len(nodes),) * 2)
    for (u, p), n in weights.items():
        a[place[u], place[p]] = a[place[p], place[u]] = n
    walk = a / a.sum(0)
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * walk, np.full(len(nodes), 0.15 / len(nodes)))
    return {n: (int((a[i] > 0).sum()), scores[i]) for n, i in place.items()}


def test_influence_equals_a_dense_solution(spark):
    edits = [(e["wiki"], e["title"], e["user"]) for e in pydata.events("sf0.001")
             if pydata.human(e) and e["type"] in ("edit", "new") and None not in (e["wiki"], e["title"], e["user"])]
    got = influence.editor_page_influence(spark, scale_dir("sf0.001")).collect()
    expected = _exact_influence(edits)
    assert {(r["kind"], r["wiki"], r["name"]): r["links"] for r in got} == {n: links for n, (links, _) in expected.items()}
    for r in got:
        assert r["score"] == pytest.approx(expected[r["kind"], r["wiki"], r["name"]][1], rel=2e-4)
    assert sum(r["score"] for r in got) == pytest.approx(1, abs=1e-4)
    assert influence.influence(spark.createDataFrame([], "wiki string, title string, user string")).count() == 0


def _best_split(x, first, shortest):
    """The best of all splits, by trying each."""
    n = len(x)
    hours = [(first + i) % 24 for i in range(n)]
    e = [np.mean([v for v, h in zip(x, hours) if h == hour]) for hour in hours]
    spread = max(1, np.mean([(v - m) ** 2 / m for v, m in zip(x, e) if m] or [0]))
    found = []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if min(b - a for a, b in zip(edges, edges[1:])) < shortest:
                continue
            cost = 3 * spread * math.log(n) * (k + 1)
            for a, b in zip(edges, edges[1:]):
                total = sum(x[a:b])
                cost -= total * math.log(total / sum(e[a:b])) if total else 0
            found.append((round(cost, 7), k, edges))
    return min(found)[2]


def test_levels_are_the_best_of_all_splits():
    rng = np.random.default_rng(1)
    for case in range(12):
        n = 85
        daily = 5 + 4 * np.sin(np.arange(n) * np.pi / 12)
        steps = np.ones(n)
        steps[30 + case:] = 1 + case % 4
        x = rng.poisson(daily * steps * (case > 0))
        got = levels.level_periods(x, 7)
        assert [a for a, *_ in got] + [n] == _best_split(x.tolist(), 7, 24), case
        assert sum(total for *_, total, _ in got) == x.sum()
    assert len(levels.level_periods(np.arange(10), 0)) == 1  # too short to split


def test_activity_levels_find_a_planted_shift_and_leave_a_steady_wiki(spark):
    rng = np.random.default_rng(2)
    rows = [("shifted", 1000 + h, int(rng.poisson(20 if h < 200 else 50))) for h in range(400)]
    rows += [("steady", 1000 + h, int(rng.poisson(20 + 10 * (h % 24 < 12)))) for h in range(400)]
    hourly = spark.createDataFrame(rows, "wiki string, hour long, pages long").where("pages > 0")
    got = defaultdict(list)
    for r in levels.activity_levels(hourly, 1000, 1399).collect():
        got[r["wiki"]].append((r["period_start"].timestamp() / 3600 - 1000, r["level"]))
    assert len(got["steady"]) == 1 and len(got["shifted"]) == 2
    assert abs(sorted(got["shifted"])[1][0] - 200) <= 3


def test_wiki_levels_cover_all_hours_and_pages(spark):
    titles = {(e["wiki"], e["record_time"].replace(minute=0, second=0, microsecond=0), e["title"])
              for e in pydata.events("sf0.01") if pydata.human(e) and e["wiki"] is not None and e["title"] is not None}
    got = levels.wiki_activity_levels(spark, scale_dir("sf0.01")).collect()
    per_wiki = Counter()
    for r in got:
        per_wiki[r["wiki"]] += r["pages"]
    assert per_wiki == Counter(wiki for wiki, _, _ in titles)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_day_before(spark, scale):
    records = read_records(spark, scale_dir(scale))
    last = records.agg(F.max(F.floor(F.unix_seconds("timestamp") / 3600))).first()[0]
    start = last - 24
    counts = {(r["wiki"], r["hour"]): r["events"] for r in levels.human_events_hourly(records).collect()}
    known = records.where(F.unix_seconds("timestamp") < start * 3600)
    got = {(r["wiki"], int(r["hour_start"].timestamp()) // 3600): r["expected_events"] for r in levels.forecast(known).collect()}
    wikis = {w for w, _ in counts}
    hours = range(start, start + 24)
    assert {h for _, h in got} == set(hours) and min(got.values()) >= 0
    error = sum(abs(counts.get((w, h), 0) - got.get((w, h), 0)) for w in wikis for h in hours)
    naive = sum(abs(counts.get((w, h), 0) - counts.get((w, h - 24), 0)) for w in wikis for h in hours)
    assert error <= naive


def test_forecast_of_a_steady_day_repeats_it(spark):
    rows = [("a", h, 1 + h % 24) for h in range(100, 300)] + [("b", 150, 5)]
    got = {(r["wiki"], int(r["hour_start"].timestamp()) // 3600): r["expected_events"] for r in levels.hourly_forecast(
        spark.createDataFrame(rows, "wiki string, hour long, events long"), 100, 299).collect()}
    assert len(got) == 48
    assert all(got["a", h] == pytest.approx(1 + h % 24) for h in range(300, 324))
    assert sum(got["b", h] > 0 for h in range(300, 324)) == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_editor_overlap_within_bounds(spark, scale):
    users = defaultdict(set)
    for e in pydata.events(scale):
        if pydata.human(e) and None not in (e["wiki"], e["user"], e["timestamp"]):
            users[pydata.day_of(e["timestamp"]), e["wiki"]].add(e["user"])
    got = {(r["day"], r["wiki_a"], r["wiki_b"]): r for r in levels.wiki_editor_overlap(spark, scale_dir(scale)).collect()}
    assert set(got) == {(day, a, b) for (day, a), (other, b) in itertools.product(users, users) if day == other and a < b}
    for (day, a, b), r in got.items():
        ua, ub = users[day, a], users[day, b]
        assert abs(r["editors_a"] - len(ua)) <= 0.05 * len(ua) + 1 and abs(r["editors_b"] - len(ub)) <= 0.05 * len(ub) + 1
        assert abs(r["editors_both"] - len(ua & ub)) <= 0.05 * len(ua | ub) + 1


def test_a_long_chain_takes_few_rounds(spark):
    links = spark.range(2, 3000).select(F.lit("w").alias("wiki"), F.col("id").alias("revision"), (F.col("id") - 1).alias("parent"))
    got = revisions.chain_places(links.unionByName(spark.createDataFrame([("w", 5000, 17)], links.schema)))
    rows = {r["revision"]: r for r in got.collect()}
    assert all(rows[i]["place"] == i - 1 and rows[i]["chain"] == 2 for i in range(2, 3000))
    assert rows[2]["gap"] and rows[17]["followers"] == 2 and rows[5000]["place"] == 17


def test_last_before_looks_across_blocks(spark):
    states = spark.createDataFrame([("a", 5, 1), ("a", 100, 2), ("b", 7, 3)], "k string, at long, v int")
    points = spark.createDataFrame([(i, k, at) for i, (k, at) in enumerate(
        [("a", 5), ("a", 6), ("a", 99), ("a", 100), ("a", 1000), ("b", 7), ("b", 50), ("c", 1)])], "i int, k string, at long")
    got = {r["i"]: r["state"] and r["state"]["v"] for r in last_before(points, states, ["k"], "at", 10).collect()}
    assert got == {0: None, 1: 1, 2: 1, 3: 1, 4: 2, 5: None, 6: 3, 7: None}


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_page_history_stream_equals_the_report_in_any_order(spark, tmp_dir):
    out, ck, src = (os.path.join(tmp_dir, n) for n in ("out", "ck", "src"))
    records = read_records(spark, scale_dir("odd"))
    for i, part in enumerate(("offset >= 700", "offset < 400", "offset >= 300 and offset < 700")):  # some records twice
        records.where(part).write.parquet(os.path.join(src, f"b{i}"))
        jobs.page_history_job(spark, src + "/*", out, ck, trigger={"availableNow": True}).awaitTermination()
    report = pages.page_state_history(spark, scale_dir("odd"))
    assert _bag(jobs.read_page_history(spark, out)) == _bag(report)
    now = report.where("valid_to is null").select("wiki", "title", "valid_from", "last_user", "revision", "bytes")
    assert _bag(now) == _bag(pages.current_page_table(spark, scale_dir("odd")))


def test_delivery_stream_equals_the_report(spark, tmp_dir):
    out, ck, src, sse = (os.path.join(tmp_dir, n) for n in ("out", "ck", "src", "sse"))
    records = read_records(spark, scale_dir("odd"))
    chunks = spark.read.parquet(f"{scale_dir('odd')}/sse_chunks.parquet")
    for i in range(2):
        records.where(F.col("offset") % 2 == i).write.parquet(os.path.join(src, f"b{i}"))
        chunks.where(F.col("chunk_id") % 2 != i).write.parquet(os.path.join(sse, f"b{i}"))
        jobs.delivery_check_job(spark, src + "/*", sse + "/*", out, ck, trigger={"availableNow": True}).awaitTermination()
    report = capture.capture_delivery_check(spark, scale_dir("odd"))
    last = max(records.agg(F.max("timestamp")).first()[0], chunks.agg(F.max("received_at")).first()[0])
    passed = report.where(F.unix_micros("captured_at") + 3600 * 1_000_000 < F.unix_micros(F.lit(last)))
    assert _bag(jobs.read_undelivered(spark, out)) == _bag(passed)
    assert report.count() > 0


def test_united_events_job_is_repeatable(spark, tmp_dir):
    first, second = (capture.united_events_job(spark, scale_dir("odd"), tmp_dir + "/events") for _ in range(2))
    assert first != second and _bag(spark.read.parquet(first)) == _bag(spark.read.parquet(second))
