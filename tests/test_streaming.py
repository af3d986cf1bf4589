"""Streaming jobs: restart and replay leave no loss or duplicates, windows
close as the watermark moves, and SSE capture is published with progress."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from changelens.schemas import SSE_CHUNK_SCHEMA
from changelens.sources.tables import read_records
from changelens.streaming import jobs
from tests.conftest import scale_dir
from tests.streams import EPOCH, envelope, write_batch

AVAILABLE_NOW = {"availableNow": True}


def _drop_last_commit(ck):
    last = sorted(glob.glob(os.path.join(ck, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run(query):
    query.awaitTermination()
    return query


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_raw_archive_restarts_without_loss_or_duplicates(spark, tmp_dir):
    records = read_records(spark, scale_dir("odd"))
    parts = records.randomSplit([0.4, 0.3, 0.3], seed=3)
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("src", "archive", "ck"))
    for i, part in enumerate(parts[:2]):
        part.write.parquet(os.path.join(src, f"part{i}"))
    _run(jobs.raw_archive_job(spark, src + "/*", out, ck, trigger=AVAILABLE_NOW, max_files_per_trigger=1))
    parts[2].write.parquet(os.path.join(src, "part2"))
    _run(jobs.raw_archive_job(spark, src + "/*", out, ck, trigger=AVAILABLE_NOW))
    _run(jobs.raw_archive_job(spark, src + "/*", out, ck, trigger=AVAILABLE_NOW))
    archived = spark.read.parquet(out)
    assert archived.columns == records.columns
    assert _rows(archived) == _rows(records)


def test_raw_archive_replayed_batch_adds_nothing(spark, tmp_dir):
    records = read_records(spark, scale_dir("sf0.001"))
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("src", "archive", "ck"))
    records.write.parquet(os.path.join(src, "p0"))
    _run(jobs.raw_archive_job(spark, src + "/*", out, ck, trigger=AVAILABLE_NOW))
    _drop_last_commit(ck)
    _run(jobs.raw_archive_job(spark, src + "/*", out, ck, trigger=AVAILABLE_NOW))
    assert _rows(spark.read.parquet(out)) == _rows(records)


def test_identity_slot_and_custom_transform(spark, tmp_dir):
    records = read_records(spark, scale_dir("sf0.001"))
    src = os.path.join(tmp_dir, "src")
    records.write.parquet(os.path.join(src, "p0"))
    out, ck = os.path.join(tmp_dir, "a"), os.path.join(tmp_dir, "ck")
    _run(jobs.raw_archive_job(spark, src + "/*", out, ck, trigger=AVAILABLE_NOW,
                              transform=lambda df: df.where(F.col("partition") == 0)))
    assert spark.read.parquet(out).count() == records.where("partition = 0").count()


def _edge_rows(seconds_types, start_offset=0):
    return [envelope(s, t, start_offset + i) for i, (s, t) in enumerate(seconds_types)]


def _window_counts(seconds_types):
    """(type, window end in seconds) -> events in the 300 seconds before it, ends at multiples of 10."""
    return Counter((t, end) for s, t in seconds_types for end in range(s // 10 * 10 + 10, s // 10 * 10 + 310, 10))


def _history_counts(spark, hist):
    rows = jobs.read_history(spark, hist).select(
        "type", "count", (F.unix_seconds("load_dttm") - int(EPOCH.timestamp())).alias("end")).collect()
    assert len({(r["type"], r["end"]) for r in rows}) == len(rows)
    return Counter({(r["type"], r["end"]): r["count"] for r in rows})


def test_human_activity_history_counts_late_records(spark, tmp_dir):
    src, hist, ck = (os.path.join(tmp_dir, n) for n in ("src", "hist", "ck"))
    parts = [[(2000, "edit"), (9, "edit")], [(0, "edit"), (12, "new"), (299, "edit")], [(300, "edit"), (5, "new"), (1999, "new")]]
    seen = []
    for i, part in enumerate(parts):
        write_batch(spark, src, f"b{i}", _edge_rows(part, 10 * i))
        _run(jobs.human_activity_job(spark, src + "/*", hist, ck, trigger=AVAILABLE_NOW))
        seen += part
        assert _history_counts(spark, hist) == _window_counts(seen)


def test_human_activity_matches_the_batch_report_in_out_of_order_parts(spark, tmp_dir):
    from changelens.plans.type_counts import human_type_counts_sliding

    src, hist, ck = (os.path.join(tmp_dir, n) for n in ("src", "hist", "ck"))
    records = read_records(spark, scale_dir("sf0.001"))
    for i, part in enumerate(("offset % 3 = 2", "offset % 3 = 0", "offset % 3 = 1")):
        records.where(part).write.parquet(os.path.join(src, f"p{i}"))
        _run(jobs.human_activity_job(spark, src + "/*", hist, ck, trigger=AVAILABLE_NOW))
    report = human_type_counts_sliding(spark, scale_dir("sf0.001"))
    assert _rows(jobs.read_history(spark, hist)) == _rows(report.select("type", "count", F.col("window_end")))


def test_second_job_leaves_earlier_history_alone(spark, tmp_dir):
    src, other, hist = (os.path.join(tmp_dir, n) for n in ("src", "other", "hist"))
    write_batch(spark, src, "b0", _edge_rows([(0, "edit")]))
    write_batch(spark, other, "b0", _edge_rows([(700, "new")]))
    _run(jobs.human_activity_job(spark, src + "/*", hist, os.path.join(tmp_dir, "ck1"), trigger=AVAILABLE_NOW))
    _run(jobs.human_activity_job(spark, other + "/*", hist, os.path.join(tmp_dir, "ck2"), trigger=AVAILABLE_NOW))
    assert _history_counts(spark, hist) == _window_counts([(0, "edit"), (700, "new")])


def test_windows_of_two_jobs_are_not_added_up(spark, tmp_dir):
    src, hist = (os.path.join(tmp_dir, n) for n in ("src", "hist"))
    write_batch(spark, src, "b0", _edge_rows([(0, "edit"), (3, "new")]))
    _run(jobs.human_activity_job(spark, src + "/*", hist, os.path.join(tmp_dir, "ck1"), trigger=AVAILABLE_NOW))
    write_batch(spark, src, "b1", _edge_rows([(4, "log"), (700, "edit")], 5))
    _run(jobs.human_activity_job(spark, src + "/*", hist, os.path.join(tmp_dir, "ck2"), trigger=AVAILABLE_NOW))
    assert _history_counts(spark, hist) == _window_counts([(0, "edit"), (3, "new"), (700, "edit")])


class _Snapshots:
    """A keyed table in memory."""

    def __init__(self, rows=()):
        self.rows, self.calls = dict(rows), []

    def latest(self, spark):
        return max((EPOCH + dt.timedelta(seconds=end) for _, end in self.rows), default=None)

    def replace(self, rows):
        got = rows.select("type", "count", (F.unix_seconds("load_dttm") - int(EPOCH.timestamp())).alias("end")).collect()
        self.calls.append({(r["type"], r["end"]): r["count"] for r in got})
        self.rows.update(self.calls[-1])


def test_snapshots_follow_the_clock_and_late_records(spark, tmp_dir):
    src, clock, ck = (os.path.join(tmp_dir, n) for n in ("src", "clock", "ck"))
    table = _Snapshots({("edit", 20): 99})  # a row of an earlier run
    seen = []

    def step(name, events, now):
        write_batch(spark, src, name, _edge_rows(events, 10 * len(seen)))
        spark.createDataFrame([(EPOCH + dt.timedelta(seconds=now),)], "timestamp timestamp").write.parquet(f"{clock}/{name}")
        seen.extend(events)
        ticks = spark.readStream.schema("timestamp timestamp").parquet(clock + "/*")
        _run(jobs.snapshot_job(spark, src + "/*", table, ck, trigger=AVAILABLE_NOW, ticks=ticks))
        expected = {key: n for key, n in _window_counts(seen).items() if 20 < key[1] <= now}
        assert table.rows == {("edit", 20): 99, **expected}
        return table.calls[-1]

    step("a", [(1, "edit"), (12, "new"), (12, "edit")], 65)
    assert set(step("b", [], 130)) == {(t, end) for t in ("edit", "new") for end in range(70, 131, 10)}  # no record arrives
    # A late record changes its own windows only.
    assert {end for _, end in step("c", [(45, "edit")], 131)} == set(range(50, 131, 10))
    last = step("d", [], 2000)
    assert max(end for _, end in last) == 340  # the window of the last record is empty from then on
    _drop_last_commit(ck)
    before = dict(table.rows)
    step("e", [], 2010)
    assert table.calls[-2] == last and table.rows == before


def test_ingest_reports_survive_stops_and_replays(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("src", "out", "ck"))
    for i, n in enumerate((150, 20, 250)):
        write_batch(spark, src, f"b{i}", [envelope(j, "edit", 1000 * i + j) for j in range(n)])
        _run(jobs.ingest_totals_job(spark, src + "/*", out, ck, trigger=AVAILABLE_NOW))
        if i == 1:
            _drop_last_commit(ck)
    reports = jobs.read_ingest_reports(spark, out).collect()
    assert sorted((r["messages"], r["batch_id"]) for r in reports) == [(100, 0), (200, 2), (300, 2), (400, 2)]


def test_human_activity_replayed_batch_adds_no_history(spark, tmp_dir):
    src, hist, ck = (os.path.join(tmp_dir, n) for n in ("src", "hist", "ck"))
    write_batch(spark, src, "b0", _edge_rows([(0, "edit"), (9, "edit"), (10, "edit"), (12, "new"), (2000, "tick")]))
    _run(jobs.human_activity_job(spark, src + "/*", hist, ck, trigger=AVAILABLE_NOW))
    before = jobs.read_history(spark, hist).count()
    _drop_last_commit(ck)
    _run(jobs.human_activity_job(spark, src + "/*", hist, ck, trigger=AVAILABLE_NOW))
    assert jobs.read_history(spark, hist).count() == before > 0


def test_bot_and_excluded_rows_do_not_count(spark, tmp_dir):
    src, hist, ck = (os.path.join(tmp_dir, n) for n in ("src", "hist", "ck"))
    rows = _edge_rows([(0, "edit")]) + [envelope(5000, "142", 5), envelope(5001, "edit", 6, bot=True)]
    write_batch(spark, src, "b0", rows)
    _run(jobs.human_activity_job(spark, src + "/*", hist, ck, trigger=AVAILABLE_NOW))
    write_batch(spark, src, "b1", [envelope(5002, "142", 7)])
    _run(jobs.human_activity_job(spark, src + "/*", hist, ck, trigger=AVAILABLE_NOW))
    history = jobs.read_history(spark, hist)
    assert history.count() == 30
    assert set(r[0] for r in history.select("type").distinct().collect()) == {"edit"}


def test_capture_ingest_publishes_payloads_with_progress(spark, tmp_dir):
    from changelens.plans.capture import sse_capture_ingest

    chunks = spark.read.parquet(f"{scale_dir('sf0.01')}/sse_chunks.parquet")
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("chunks", "topic", "ck"))
    chunks.write.parquet(os.path.join(src, "p0"))
    progress = jobs.IngestProgress()
    try:
        _run(jobs.capture_ingest_job(spark, src + "/*", out, ck, trigger=AVAILABLE_NOW, progress=progress))
    finally:
        spark.streams.removeListener(progress)
    published = spark.read.parquet(out)
    expected = sse_capture_ingest(spark, scale_dir("sf0.01"))
    assert published.where(F.col("key").isNotNull()).count() == 0
    assert _rows(published.select("value")) == _rows(expected.select("value"))
    total = expected.count()
    assert progress.total == total
    assert progress.reports == list(range(100, total + 1, 100))


def test_capture_ingest_publishes_late_chunks_once(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("chunks", "topic", "ck"))
    for i, chunks in enumerate(([(1, 9)], [(2, 1), (1, 9)])):
        rows = [(c, "a", EPOCH + dt.timedelta(days=day), f'data: {{"id":{c}}}\n\n') for c, day in chunks]
        spark.createDataFrame(rows, SSE_CHUNK_SCHEMA).write.parquet(os.path.join(src, f"b{i}"))
        _run(jobs.capture_ingest_job(spark, src + "/*", out, ck, trigger=AVAILABLE_NOW))
    assert sorted(r["value"] for r in spark.read.parquet(out).collect()) == ['{"id":1}', '{"id":2}']
