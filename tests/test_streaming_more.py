"""More streaming jobs: event-time, per-wiki and session streams equal their
batch reports in any order of arrival; a latest-only read sees only records after the saved positions; a consumer commits its
new position after processing."""

from __future__ import annotations

import os
from collections import Counter


from changelens.plans import activity, maintenance, offsets, pages, type_counts
from changelens.schemas import ENVELOPE_SCHEMA
from changelens.sources.tables import read_offset_commits, read_records
from changelens.sources.topic import end_positions, read_latest
from changelens.streaming import jobs
from tests.conftest import scale_dir
from tests.streams import EPOCH, envelope, write_batch

NOW = {"availableNow": True}


def _run_in_parts(job, spark, tmp_dir, **kw):
    """Run the job on the sample in three parts, the latest offsets first, each after a restart."""
    out, ck, src = (os.path.join(tmp_dir, n) for n in ("out", "ck", "src"))
    records = read_records(spark, scale_dir("odd"))
    for i, part in enumerate(("offset >= 700", "offset < 300", "offset >= 300 and offset < 700")):
        records.where(part).write.parquet(os.path.join(src, f"b{i}"))
        job(spark, src + "/*", out, ck, trigger=NOW, **kw).awaitTermination()
    return out


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_event_time_stream_equals_batch(spark, tmp_dir):
    got = jobs.read_window_counts(spark, _run_in_parts(jobs.event_time_counts_job, spark, tmp_dir))
    cols = ["window_start", "window_end", "type", "count"]
    want = type_counts.event_time_sliding_counts(spark, scale_dir("odd"))
    assert _bag(got, cols) == _bag(want, cols)


def test_wiki_stream_equals_batch(spark, tmp_dir):
    got = jobs.read_window_counts(spark, _run_in_parts(jobs.wiki_type_counts_job, spark, tmp_dir), ("wiki", "type"))
    cols = ["window_start", "window_end", "wiki", "type", "count"]
    want = type_counts.wiki_type_counts_sliding(spark, scale_dir("odd"))
    assert _bag(got, cols) == _bag(want, cols)


def test_session_stream_equals_batch(spark, tmp_dir):
    got = jobs.read_user_sessions(spark, _run_in_parts(jobs.user_sessions_job, spark, tmp_dir))
    cols = ["wiki", "user", "session_start", "session_end", "events"]
    want = activity.user_edit_sessions(spark, scale_dir("odd"))
    assert _bag(got, cols) == _bag(want, cols)


def test_late_record_joins_two_sessions(spark, tmp_dir):
    out, ck, src = (os.path.join(tmp_dir, n) for n in ("out", "ck", "src"))
    for i, seconds in enumerate(([0, 3000, 10**6], [1500])):
        write_batch(spark, src, f"b{i}", [envelope(s, "edit", 10 * i + n) for n, s in enumerate(seconds)])
        jobs.user_sessions_job(spark, src + "/*", out, ck, trigger=NOW).awaitTermination()
    assert sorted(r["events"] for r in jobs.read_user_sessions(spark, out).collect()) == [1, 3]


def test_read_latest_keeps_only_new_records(spark, tmp_dir):
    records = read_records(spark, scale_dir("sf0.001"))
    first, second = records.where("offset < 60"), records.where("offset >= 60")
    src = os.path.join(tmp_dir, "src")
    first.write.parquet(os.path.join(src, "b0"))
    positions = end_positions(spark.read.parquet(os.path.join(src, "b0")))
    second.write.parquet(os.path.join(src, "b1"))
    stream = read_latest(spark, src + "/*", positions=positions)
    q = stream.writeStream.format("parquet").option("checkpointLocation", os.path.join(tmp_dir, "ck")).trigger(
        availableNow=True).start(os.path.join(tmp_dir, "out"))
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(tmp_dir, "out"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in second.collect())


def test_latest_job_counts_what_arrives_after_its_first_start(spark, tmp_dir):
    out, ck, src = (os.path.join(tmp_dir, n) for n in ("out", "ck", "src"))
    for i, seconds in enumerate((0, 100, 200)):
        write_batch(spark, src, f"b{i}", [envelope(seconds, "edit", i)])
        # The third record arrives while the job is down.
        jobs.pane_counts_job(spark, src + "/*", out, ck, trigger=NOW, latest=True).awaitTermination()
    starts = [r.window_start.timestamp() for r in spark.read.parquet(out).collect()]
    assert sorted(s - EPOCH.timestamp() for s in starts) == [100, 200]


def test_consume_and_commit(spark, tmp_dir):
    data_dir = scale_dir("odd")
    commits_path = os.path.join(tmp_dir, "commits")
    read_offset_commits(spark, data_dir).write.parquet(commits_path)
    records = read_records(spark, data_dir)
    seen = []
    appended = maintenance.consume_and_commit_job(spark, records, commits_path, "type-counts",
                                                  lambda df: seen.append(df.count()))
    assert seen[0] == offsets.unconsumed_records(spark, data_dir).count()
    ends = {r.partition: r.next_offset for r in end_positions(records).collect()}
    pending = offsets.unconsumed_records(spark, data_dir)
    touched = {r.partition for r in pending.select("partition").distinct().collect()}
    assert {r.partition: r.committed_offset for r in appended.collect()} == {p: ends[p] for p in touched}
    ids = [r.commit_id for r in spark.read.parquet(commits_path).collect()]
    assert len(ids) == len(set(ids))
    seen.clear()
    again = maintenance.consume_and_commit_job(spark, records, commits_path, "type-counts",
                                               lambda df: seen.append(df.count()))
    assert seen == [0] and again.count() == 0


def test_tumbling_stream_equals_batch(spark, tmp_dir):
    got = jobs.read_window_counts(spark, _run_in_parts(jobs.tumbling_counts_job, spark, tmp_dir), length_s=5, slide_s=5)
    cols = ["window_start", "window_end", "type", "count"]
    want = type_counts.tumbling_type_counts(spark, scale_dir("odd"))
    assert _bag(got, cols) == _bag(want, cols)


def test_page_table_stream_equals_batch(spark, tmp_dir):
    got = jobs.read_page_table(spark, _run_in_parts(jobs.page_table_job, spark, tmp_dir))
    want = pages.current_page_table(spark, scale_dir("odd"))
    assert want.count() > 0 and _bag(got, want.columns) == _bag(want, want.columns)


def test_records_that_arrive_during_processing_stay_uncommitted(spark, tmp_dir):
    src, commits_path = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "commits")
    write_batch(spark, src, "b0", [envelope(i, "edit", i) for i in range(5)])
    read_offset_commits(spark, scale_dir("odd")).where("false").write.parquet(commits_path)
    seen = []

    def process(batch):
        write_batch(spark, src, "b1", [envelope(9, "edit", 5)])
        seen.extend(r["offset"] for r in batch.collect())

    records = spark.read.schema(ENVELOPE_SCHEMA).parquet(src + "/*")
    appended = maintenance.consume_and_commit_job(spark, records, commits_path, "audit", process)
    assert sorted(seen) == [0, 1, 2, 3, 4] and [r["committed_offset"] for r in appended.collect()] == [5]


def test_publish_backfill(spark, tmp_dir):
    from changelens.plans import capture

    target = os.path.join(tmp_dir, "topic")
    recovered = capture.publish_backfill(spark, scale_dir("odd"), target, fmt="parquet")
    published = spark.read.parquet(target)
    assert published.where("key is not null").count() == 0
    assert set(r.topic for r in published.select("topic").distinct().collect()) == {"changes"}
    assert _bag(published, ["value"]) == _bag(recovered, ["value"])
