"""Reports without an SQL statement, checked against brute-force Python
versions or against the error bounds they promise."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from changelens.plans import activity, capture, maintenance, models, quality, type_counts
from tests import pyref
from tests.conftest import scale_dir
from tests.pydata import day_of, events, human, table, ts

SCALES = ["sf0.01", "odd"]


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.mark.parametrize("scale", SCALES)
def test_user_edit_sessions(spark, scale):
    times = defaultdict(list)
    for e in events(scale):
        if human(e) and e["wiki"] is not None and e["user"] is not None and e["timestamp"] is not None:
            times[(e["wiki"], e["user"])].append(e["timestamp"])
    want = Counter()
    for key, ts_list in times.items():
        ts_list.sort()
        start = prev = ts_list[0]
        n = 0
        for t in ts_list:
            if t - prev > 1800:
                want[(*key, start, prev, n)] += 1
                start, n = t, 0
            prev = t
            n += 1
        want[(*key, start, prev, n)] += 1
    got = Counter(
        (r.wiki, r.user, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.events)
        for r in activity.user_edit_sessions(spark, scale_dir(scale)).collect()
    )
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_editors_within_bound(spark, scale):
    exact = {(r.wiki, r.hour_start): (r.events, r.editors) for r in activity.distinct_editors_hourly(spark, scale_dir(scale)).collect()}
    approx = activity.approx_distinct_editors_hourly(spark, scale_dir(scale)).collect()
    assert len(approx) == len(exact)
    for r in approx:
        events_, editors = exact[(r.wiki, r.hour_start)]
        assert r.events == events_
        assert abs(r.editors_est - editors) <= 0.05 * editors + 1


@pytest.mark.parametrize("scale", SCALES)
def test_length_change_quantiles_within_rank_bound(spark, scale):
    deltas = defaultdict(list)
    for e in events(scale):
        ln = e["length"]
        if (human(e) and e["type"] == "edit" and e["wiki"] is not None and e["timestamp"] is not None
                and ln is not None and ln["new"] is not None and ln["old"] is not None):
            deltas[(e["wiki"], day_of(e["timestamp"]))].append(ln["new"] - ln["old"])
    got = activity.length_change_quantiles(spark, scale_dir(scale)).collect()
    assert len(got) == len(deltas)
    for r in got:
        values = sorted(deltas[(r.wiki, r.day)])
        n = len(values)
        assert r.edits == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_approx_heavy_titles_bounds(spark, scale):
    per_wiki = defaultdict(Counter)
    for e in events(scale):
        if human(e) and e["type"] == "edit" and e["wiki"] is not None and e["title"] is not None:
            per_wiki[e["wiki"]][e["title"]] += 1
    got = {(r.wiki, r.title): r for r in activity.approx_heavy_titles(spark, scale_dir(scale)).collect()}
    for wiki, titles in per_wiki.items():
        n = sum(titles.values())
        for title, f in titles.items():
            if f >= 0.01 * n:
                assert (wiki, title) in got
            if f < 0.005 * n:
                assert (wiki, title) not in got
    for (wiki, title), r in got.items():
        n = sum(per_wiki[wiki].values())
        assert r.total_edits == n
        assert abs(r.est_edits - per_wiki[wiki][title]) <= 0.005 * n


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_stratified_sample_bounds(spark, scale):
    population = {}
    for e in events(scale):
        if human(e) and e["wiki"] is not None:
            population[(e["partition"], e["offset"])] = (e["wiki"], e["type"], e["user"], e["title"])
    got = activity.stratified_event_sample(spark, scale_dir(scale)).collect()
    keys = [(r.partition, r.offset) for r in got]
    assert len(keys) == len(set(keys))
    kept = Counter()
    for r in got:
        assert population[(r.partition, r.offset)] == (r.wiki, r.type, r.user, r.title)
        kept[r.wiki] += 1
    sizes = Counter(w for (w, *_rest) in population.values())
    for wiki, n in sizes.items():
        assert abs(kept[wiki] - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def _components_brute(scale):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    page_user = {}
    for e in events(scale):
        if human(e) and e["type"] in ("edit", "new") and e["wiki"] and e["title"] is not None and e["user"] is not None:
            u = e["user"]
            parent.setdefault(u, u)
            page = (e["wiki"], e["title"])
            if page in page_user:
                a, b = find(u), find(page_user[page])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                page_user[page] = u
    groups = defaultdict(list)
    for u in parent:
        groups[find(u)].append(u)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for u in members:
            out[u] = (smallest, len(members))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_user_coedit_components(spark, scale):
    want = _components_brute(scale)
    got = {r.user: (r.component, r.size) for r in models.user_coedit_components(spark, scale_dir(scale)).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    from changelens.operators.components import connected_components

    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 300)] + [(1000, 1001), (1002, 1002)], "u long, v long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(got[i] == 0 for i in range(301))
    assert got[1000] == got[1001] == 1000 and got[1002] == 1002


def _sse_payloads(body: str):
    lines = body.replace("\r\n", "\n").split("\n")
    frames, cur = [], []
    for ln in lines:
        if ln == "":
            if cur:
                frames.append(cur)
            cur = []
        else:
            cur.append(ln)
    if cur:
        frames.append(cur)
    out = []
    for fr in frames:
        data = [ln[5:][1:] if ln[5:].startswith(" ") else ln[5:] for ln in fr if ln.startswith("data:")]
        if data and "\n".join(data) != "":
            out.append("\n".join(data))
    return frames, out


# Made-up SSE capture for the test: a comment frame, a two-line payload, a
# payload without the space after the colon and an empty data frame.
SSE_TEXT = ':ok\n\nevent: message\nid: 1\ndata: {"a":1}\n\ndata: {"a":\ndata: 2}\n\ndata:x\n\ndata:\n\n'


@pytest.mark.parametrize("crlf", [False, True])
def test_sse_fixture(spark, crlf):
    from changelens.sources.sse import extract_sse_payloads

    body = SSE_TEXT.replace("\n", "\r\n") if crlf else SSE_TEXT
    df = spark.createDataFrame([(1, body)], "chunk_id long, body string")
    got = [(r.frame_no, r.value) for r in extract_sse_payloads(df).orderBy("frame_no").collect()]
    assert got == [(1, '{"a":1}'), (2, '{"a":\n2}'), (3, "x")]


@pytest.mark.parametrize("scale", SCALES)
def test_sse_capture_ingest_and_frame_stats(spark, scale):
    chunks = {}
    for r in table(scale, "sse_chunks"):
        chunks[r["chunk_id"]] = r
    want_rows, want_stats = Counter(), {}
    for cid, r in chunks.items():
        frames, payloads = _sse_payloads(r["body"])
        for i, p in enumerate(payloads, 1):
            want_rows[(cid, i, None, p, "changes")] += 1
        comment = sum(all(ln.startswith(":") for ln in fr) for fr in frames)
        want_stats[cid] = (r["capture"], len(frames), comment, len(payloads), "\r\n" in r["body"], len(r["body"]))
    got = Counter(tuple(r) for r in capture.sse_capture_ingest(spark, scale_dir(scale)).collect())
    assert got == want_rows
    stats = {r.chunk_id: tuple(r)[1:] for r in capture.capture_frame_stats(spark, scale_dir(scale)).collect()}
    assert stats == want_stats


@pytest.mark.parametrize("scale", SCALES)
def test_capture_reconciliation_and_backfill(spark, scale):
    topic_ids = {e["meta"]["id"] for e in events(scale) if e["meta"] and e["meta"]["id"] is not None}
    chunks = {r["chunk_id"]: r for r in table(scale, "sse_chunks")}
    recon = defaultdict(lambda: [0, 0, 0])
    first, occ = {}, Counter()
    for cid, r in chunks.items():
        _, payloads = _sse_payloads(r["body"])
        hour = r["received_at"].replace(minute=0, second=0, microsecond=0)
        for i, p in enumerate(payloads, 1):
            fields, _ = pyref.parse(p)
            mid = fields["meta"]["id"] if fields["meta"] else None
            c = recon[(r["capture"], hour)]
            c[0] += 1
            if mid is not None:
                c[1] += 1
                c[2] += mid in topic_ids
                if mid not in topic_ids:
                    occ[mid] += 1
                    key = (r["received_at"], cid, i)
                    if mid not in first or key < first[mid][0]:
                        first[mid] = (key, p)
    got = {(r.capture, _naive(r.hour_start)): [r.payloads, r.with_id, r.in_topic]
           for r in capture.capture_topic_reconciliation(spark, scale_dir(scale)).collect()}
    assert got == {(k[0], _naive(k[1])): v for k, v in recon.items()}
    backfill = {r.meta_id: (r.chunk_id, r.frame_no, r.value, r.occurrences)
                for r in capture.capture_backfill_missing(spark, scale_dir(scale)).collect()}
    assert backfill == {m: (k[1], k[2], p, occ[m]) for m, (k, p) in first.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_event_table(spark, scale):
    recs = {}
    for e in events(scale):
        if e["meta"] and e["meta"]["id"] is not None:
            recs[(e["partition"], e["offset"])] = e
    best, copies = {}, Counter()
    for (p, o), e in recs.items():
        mid = e["meta"]["id"]
        copies[mid] += 1
        key = (e["record_time"], p, o)
        if mid not in best or key < best[mid][0]:
            et = ts(e["timestamp"]) if e["timestamp"] is not None else None
            best[mid] = (key, (e["wiki"], e["type"], e["user"], e["title"], et))
    got = {r.meta_id: ((r.record_time, r.partition, r.offset), (r.wiki, r.type, r.user, r.title, r.event_time), r.copies)
           for r in maintenance.event_table_upsert(spark, scale_dir(scale)).collect()}
    assert set(got) == set(best)
    for mid, (key, vals) in best.items():
        g = got[mid]
        assert (_naive(g[0][0]), g[0][1], g[0][2]) == (_naive(key[0]), key[1], key[2])
        assert g[1][:4] == vals[:4] and (g[1][4] is None) == (vals[4] is None)
        assert g[2] == copies[mid]


def test_upsert_job_in_two_steps_equals_one_and_rerun_is_stable(spark, tmp_dir):
    from changelens.sources.tables import read_records

    records = read_records(spark, scale_dir("odd"))
    first = records.where("offset >= 600")
    one = f"{tmp_dir}/one"
    two = f"{tmp_dir}/two"
    maintenance.upsert_event_table_job(spark, records, one)
    maintenance.upsert_event_table_job(spark, first, two)
    maintenance.upsert_event_table_job(spark, records, two)
    a = Counter(tuple(r) for r in maintenance.read_event_table(spark, one).collect())
    b = Counter(tuple(r) for r in maintenance.read_event_table(spark, two).select(*maintenance.read_event_table(spark, one).columns).collect())
    assert a == b
    maintenance.upsert_event_table_job(spark, records, two)
    c = Counter(tuple(r) for r in maintenance.read_event_table(spark, two).select(*maintenance.read_event_table(spark, one).columns).collect())
    assert c == a
    want = Counter(tuple(r) for r in maintenance.event_table(records).select(*maintenance.read_event_table(spark, one).columns).collect())
    assert a == want


def test_split_records_job_loses_nothing(spark, tmp_dir):
    from changelens import tables
    from changelens.sources.tables import read_records

    records = read_records(spark, scale_dir("odd"))
    root = f"{tmp_dir}/split"
    maintenance.split_records_job(spark, records, root)
    out = tables.read_current(spark, root)
    assert out.count() == records.select("partition", "offset").distinct().count()
    bad = Counter(tuple(r) for r in out.where("outcome = 'bad'").select("partition", "offset", "reason").collect())
    assert bad == Counter(tuple(r) for r in quality.parse_quarantine(spark, scale_dir("odd")).collect())


def test_history_merge_is_idempotent(spark, tmp_dir):
    from changelens import tables
    from changelens.sources.tables import read_count_history

    data_dir = scale_dir("odd")
    new = maintenance.computed_history(type_counts.human_type_counts_sliding(spark, data_dir))
    seed = read_count_history(spark, data_dir)
    root = f"{tmp_dir}/hist"
    maintenance.merge_history_job(spark, new, root, seed)
    once = Counter(tuple(r) for r in tables.read_current(spark, root).collect())
    maintenance.merge_history_job(spark, new, root)
    assert Counter(tuple(r) for r in tables.read_current(spark, root).collect()) == once
    keys = Counter((t, l) for t, _, l in once)
    assert max(keys.values()) == 1
    merged = maintenance.history_upsert_merge(spark, data_dir)
    assert Counter(tuple(r) for r in merged.collect()) == once


def test_archive_compaction_job(spark, tmp_dir):
    from changelens import tables
    from changelens.sources.tables import read_records

    records = read_records(spark, scale_dir("odd"))
    root = f"{tmp_dir}/arch"
    path = maintenance.compact_archive_job(spark, records, root)
    out = spark.read.parquet(path)
    assert out.count() == records.select("partition", "offset").distinct().count()
    assert "record_date" in out.columns
    maintenance.compact_archive_job(spark, out.drop("record_date"), root)
    assert tables.current_path(spark, root) != path
    assert tables.read_current(spark, root).count() == out.count()


def test_raw_record_archive_equals_input(spark):
    from changelens.sources.tables import read_records

    got = Counter(tuple(r) for r in maintenance.raw_record_archive(spark, scale_dir("odd")).collect())
    assert got == Counter(tuple(r) for r in read_records(spark, scale_dir("odd")).collect())


def _late_drops_brute(scale, delay=600):
    rows = [e for e in events(scale) if human(e) and e["timestamp"] is not None]
    batch_of = lambda e: int(e["record_time"].timestamp() * 1_000_000) // 5_000_000
    max_et = defaultdict(lambda: -math.inf)
    for e in rows:
        b = batch_of(e)
        max_et[b] = max(max_et[b], e["timestamp"])
    order = sorted(max_et)
    watermark, seen = {}, -math.inf
    for b in order:
        watermark[b] = seen - delay
        seen = max(seen, max_et[b])
    out = defaultdict(lambda: [0, 0])
    for e in rows:
        wm = watermark[batch_of(e)]
        pane = e["timestamp"] // 10
        for k in range(30):
            start = (pane - k) * 10
            late = start + 300 <= wm
            out[(start, e["type"])][1 if late else 0] += 1
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_watermark_late_drops(spark, scale):
    got = {(int(r.window_start.timestamp()), r.type): (r["count"], r["dropped_rows"])
           for r in type_counts.watermark_late_drops(spark, scale_dir(scale)).collect()}
    assert got == _late_drops_brute(scale)


@pytest.mark.parametrize("scale", SCALES)
def test_field_type_mismatch_report(spark, scale):
    from changelens.schemas import EVENT_SCHEMA
    from pyspark.sql import types as T

    want = Counter()
    for e in events(scale):
        obj = pyref.load_object(e["text"])
        if obj is None:
            continue
        for f in EVENT_SCHEMA.fields:
            v = obj.get(f.name)
            if v is None or isinstance(f.dataType, T.StringType):
                continue
            _, fits = pyref._convert(v, f.dataType)
            if isinstance(f.dataType, T.StructType):
                if not isinstance(v, dict):
                    want[f.name] += 1
                    continue
                for g in f.dataType.fields:
                    if v.get(g.name) is not None and not pyref._convert(v[g.name], g.dataType)[1]:
                        want[f"{f.name}.{g.name}"] += 1
            elif not fits:
                want[f.name] += 1
    got = {r.field: r.mismatches for r in quality.field_type_mismatch_report(spark, scale_dir(scale)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_anonymous_users_match_ipaddress(spark, scale):
    from changelens.functions.predicates import is_ip_address

    users = sorted({e["user"] for e in events(scale) if e["user"] is not None})
    # Made-up addresses for the test, valid and invalid.
    users += ["192.168.0.1", "256.1.1.1", "1.2.3", "::", "::1", "2001:db8::8a2e:370:7334", "2001:db8:::1",
              "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9", "fe80::", "gggg::1", "01.2.3.4"]
    df = spark.createDataFrame([(u,) for u in users], "user string")
    got = {r.user: r.ip for r in df.select("user", is_ip_address("user").alias("ip")).collect()}
    for u in users:
        assert got[u] == pyref.is_ip(u), u


def test_bot_classifier_quality(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from changelens.operators import classifier
    from changelens.operators.sampling import key_uniform
    from changelens.sources.tables import read_records

    labelled, unlabelled = models.labelled_and_unlabelled(read_records(spark, scale_dir("sf0.01")))
    labelled = labelled.withColumn("_u", key_uniform(["user"], 5))
    model = classifier.fit(labelled.where("_u < 0.8"))
    test = labelled.where("_u >= 0.8").withColumn("label", F.col("bot").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="bot_probability").evaluate(classifier.score(model, test))
    assert auc >= 0.85
    out = models.bot_flag_classifier(spark, scale_dir("sf0.01"))
    rows = out.collect()
    assert len({(r.partition, r.offset) for r in rows}) == len(rows) == unlabelled.count()
    assert all(0.0 <= r.bot_probability <= 1.0 and r.predicted_bot == (r.bot_probability >= 0.5) for r in rows)
