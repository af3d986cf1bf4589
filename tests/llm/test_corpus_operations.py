"""Corpus operations against brute force on small rows made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changelens.llm import (
    code_search, contamination, language, line_dedup, mixing, near_duplicates, passages, secrets, toxicity,
)

DOC = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["".join(random.Random(i).choices("abcdefghijklmnopqrst", k=3 + i % 6)) for i in range(900)]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _documents(spark, texts, **extra):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC).withColumns({k: F.lit(v) for k, v in extra.items()})


def test_passages_match_brute_force(spark):
    shared, length = _text(1, 30), 40
    texts = [_text(2, 40) + shared, shared + _text(3, 20), "x" * 90, _text(4, 50), "é" * 30 + shared[:60], None, "", shared[5:45]]
    data = [(t or "").encode() for t in texts]
    starts = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(_documents(spark, texts), length).collect()}
    for i, b in enumerate(data):
        gone = {j for p in range(len(b) - length + 1) if starts[b[p:p + length]] > 1 for j in range(p, p + length)}
        kept = bytes(x for j, x in enumerate(b) if j not in gone)
        runs = sum(j - 1 not in gone for j in gone)
        want = (len(b), len(gone), runs, hashlib.sha256(kept).hexdigest())
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], got[i]["kept_sha256"]) == want


def test_passages_are_hashed_in_little_memory():
    texts = pa.array([_text(seed, 300) for seed in range(2000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000), pa.int64()), texts], ["row", "text"])
    list(passages._stretches(400, [batch.slice(0, 1)]))  # fills the cache of hash powers
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in passages._stretches(400, [batch])) > 2000
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_passages_reach_the_workers_in_small_batches(spark, monkeypatch):
    name, sizes = "spark.sql.execution.arrow.maxBytesPerBatch", []
    before, search = spark.conf.get(name), passages._repeated_windows
    monkeypatch.setattr(passages, "_repeated_windows", lambda *args: sizes.append(spark.conf.get(name)) or search(*args))
    passages.remove_repeated_passages(_documents(spark, [_text(1, 100)] * 2))
    assert (sizes, spark.conf.get(name)) == (["1m"], before)


def _parts(text):
    words = text.lower().split()
    shingles = [tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))] if words else []
    return Counter(shingles)


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for seed in range(12):
        base = _text(seed, 120).split()
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 14):
            copy = list(base)
            for at in rng.sample(range(120), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "two words", "two words"]
    parts, parent = [_parts(t or "") for t in texts], list(range(len(texts)))

    def find(x):
        return x if parent[x] == x else find(parent[x])

    for i, a in enumerate(parts):
        for j in range(i):
            if a and parts[j] and (a & parts[j]).total() / (a | parts[j]).total() >= 0.8:
                parent[max(find(i), find(j))] = min(find(i), find(j))
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(_documents(spark, texts)).collect()}
    assert got == {i: find(i) for i in range(len(texts))}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines_match_brute_force(spark):
    rng, lines = random.Random(9), [_text(s, 4 + s % 14)[:30 + 9 * s] for s in range(14)]
    for line in list(lines):
        for _ in range(3):
            at = rng.randrange(len(line))
            lines.append(rng.choice([line, line[:at] + "#" + line[at + 1:], line[:at] + "#" + line[at:], line[:at] + line[at + 1:],
                                     line[:at // 2] + "##" + line[at // 2:]]))
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 4]) for i in range(0, len(lines), 4)] + [None, "", "short\n\n \nshort\n\n \nshorts"]
    got = {r["doc_id"]: r["removed"] for r in line_dedup.repeated_lines(_documents(spark, texts)).collect()}
    earlier, want = [], {}
    for i, t in enumerate(texts):
        for n, line in enumerate((t or "").split("\n")):
            if line.strip():
                if line in earlier or any(_edits(line, e) <= math.isqrt(min(len(line), len(e)) // line_dedup.SPREAD) for e in earlier
                                          if min(len(line), len(e)) >= line_dedup.MIN_CHARS):
                    want.setdefault(i, []).append(n)
                earlier.append(line)
    assert got == want
    kept = line_dedup.remove_repeated_lines(_documents(spark, texts, removed=1))
    assert kept.columns == [*DOC.replace(" long", "").replace(" string", "").split(", "), "removed"]
    assert {r["doc_id"] for r in kept.collect()} >= {len(texts) - 1, len(texts) - 2, len(texts) - 3}


def _edited(rng, line, edits):
    for _ in range(edits):
        at, kind = rng.randrange(len(line)), rng.randrange(3)
        line = line[:at] + rng.choice("#é+") * (kind > 0) + line[at + (kind < 2):]
    return line


@pytest.mark.parametrize("size", [32, 64, 96])
def test_a_line_with_one_more_character_repeats_the_shorter_one(spark, size):
    line = _text(size, 40)[:size]
    for texts in ([line, line + "."], [line + "\r", line]):
        assert [r["doc_id"] for r in line_dedup.repeated_lines(_documents(spark, texts)).collect()] == [1]


def test_longer_lines_may_differ_in_more_places(spark):
    rng, lines = random.Random(4), []
    for size in (32, 35, 36, 37, 63, 64, 66, 99, 100, 103, 143, 144, 150, 260):
        base = _text(size, 60)[:size]
        allowed = math.isqrt(size // line_dedup.SPREAD)
        lines += [base, *(_edited(rng, base, n) for n in (1, 2, allowed, allowed, allowed, allowed + 1, 2 * allowed))]
        lines += ["+" * allowed + base, base + "+" * allowed, base[allowed:] + "+"]
    rng.shuffle(lines)
    got = {r["doc_id"] for r in line_dedup.repeated_lines(_documents(spark, lines)).collect()}
    long = [(i, x) for i, x in enumerate(lines) if len(x) >= line_dedup.MIN_CHARS]
    assert got == {i for i, x in long if any(
        j < i and _edits(x, y) <= math.isqrt(min(len(x), len(y)) // line_dedup.SPREAD) for j, y in long)}


def test_one_unchanged_part_of_a_long_line_is_enough(spark):
    texts, parts = [], 11
    for part in range(parts):
        for style, change in enumerate((str, lambda t: t.replace(" ", ""), lambda t: t.replace("a", "é"))):
            line = change(_text(900 + 3 * part + style, 140))[:400]
            assert len(line) == 400
            cuts = [line[i * 400 // parts:(i + 1) * 400 // parts] for i in range(parts)]
            texts += [line, "".join(c if i == part else c[:18] + "+" + c[18:] for i, c in enumerate(cuts))]
    got = {r["doc_id"] for r in line_dedup.repeated_lines(_documents(spark, texts)).collect()}
    assert got == set(range(1, len(texts), 2))


def test_places_before_the_same_word_share_a_look_up(spark):
    line = _text(5, 140)[:400]
    cut = spark.createDataFrame([(1, line, 400, 10, 36)], "id long, line string, size int, edits int, width int")
    keys = line_dedup._segments(cut, (0, None), True)
    # Eleven segments have 61 places in all.
    assert 11 <= keys.count() <= 30
    assert line_dedup._segments(cut, (0, None), False).join(keys, "key", "left_anti").isEmpty()


def test_lines_with_other_letters_are_not_compared(spark, monkeypatch):
    rng, lines = random.Random(8), []
    for _ in range(80):
        words = _text(7, 60).split()
        for at in rng.sample(range(60), 4):
            words[at] = rng.choice(WORDS)
        lines.append(" ".join(words))
    compared, near = [], line_dedup._near
    monkeypatch.setattr(line_dedup, "_near", lambda pairs, *rest: compared.append(pairs.distinct().count()) or near(pairs, *rest))
    assert line_dedup.repeated_lines(_documents(spark, lines)).count() < 8
    assert sum(compared) < 80 * 79 / 2 / 3


def test_letters_allow_every_line_within_the_edits(spark):
    rng, rows = random.Random(6), []
    for seed in range(400):
        line, edits = _text(seed, 5 + seed % 90), seed % 12
        other = line
        for _ in range(edits):
            at = rng.randrange(len(other))
            other = other[:at] + rng.choice("eat é") * rng.randrange(2) + other[at + rng.randrange(2):]
        rows.append((line, other, len(line), len(other), edits))
    pairs = spark.createDataFrame(rows, "line string, other string, size int, other_size int, edits int").withColumns(
        {"letters": line_dedup._letters("line"), "other_letters": line_dedup._letters("other")})
    near = pairs.where(F.col("edits") <= line_dedup._edits(F.least("size", "other_size"), line_dedup.SPREAD))
    assert near.count() > 200
    assert near.where(~line_dedup._close(line_dedup.SPREAD)).isEmpty()


def test_benchmark_passages_are_found_with_few_edits(spark):
    items = [_text(s, 30) for s in range(50, 54)]
    changed = items[1][:40] + "Q" + items[1][41:90] + items[1][91:]
    texts = ["É" * 9 + _text(1, 50) + items[0].upper() + _text(2, 9), changed, _text(3, 99), items[2][:80], None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in contamination.contaminated_passages(_documents(spark, texts), benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1)}
    assert got[0, 0]["edits"] == 0 and texts[0][got[0, 0]["start"]:got[0, 0]["end"]] == items[0].upper()
    assert got[1, 1]["edits"] == 2
    assert contamination.remove_contaminated(_documents(spark, texts), benchmark).count() == 4


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    sizes = [(i, f"s{i % 4}" if i % 5 else None, rng.randrange(0, 400)) for i in range(3000)]
    rows = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    got = mixing.mix_sources(rows).collect()
    assert len(got) == len(sizes) and sorted(got) == sorted(mixing.mix_sources(rows.repartition(3)).collect())
    source = {i: s for i, s, _ in sizes}
    taken, targets = Counter(), {}
    for r in got:
        assert r["taken"] <= 2 * r["size"] and (r["size"] == 0 or r["taken"] % r["size"] == 0)
        taken[source[r["doc_id"]]] += r["taken"]
        targets[source[r["doc_id"]]] = (r["target"], r["source_size"])
    total = sum(n for _, _, n in sizes)
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for name, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6 and abs(taken[name] - target) <= 400


def test_secrets_in_made_up_texts(spark):
    rng = random.Random(2)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=48))
    texts = [f"é𝄞 Password = 'hunter2hunter2' and AKIA{'Q7' * 8} end", "a token: short, secret: longenough1",
             f"see {key} here", "0a" * 16 + " " + "aaaaaaaaaaaaaaaaaaaaaaa1", None, "", "token=secret: abcdefghij"]
    got = {r["doc_id"]: r for r in secrets.find_secrets(_documents(spark, texts)).collect()}
    assert got[0]["spans"] == "assign:3:29,access:35:55"
    assert (got[1]["n_assign"], got[1]["spans"]) == (1, "assign:16:35")
    assert got[2]["spans"] == "random:4:52" and got[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert got[3]["spans"] == "hex:0:32"
    assert got[4]["spans"] == got[5]["spans"] == got[6]["spans"] == ""


def test_secrets_tell_keys_from_names(spark):
    # The names and keys are made up for the test.
    rng = random.Random(5)
    parts = ("sensor orbit chunk merge parser cursor drawer banner footer sidebar gradient kernel driver volume replica shard "
             "tablet broker tenant ledger refund coupon basket voucher campaign segment cohort revenue btn ctx pkg env").split()
    names = []
    while len(names) < 300:
        words = rng.choices(parts, k=rng.randint(3, 6))
        name = rng.choice(["_".join(words) + f"_v{rng.randint(1, 9)}", "/".join(words) + f"/{rng.randint(1990, 2027)}",
                           "".join(w.title() for w in words) + str(rng.randint(1, 99))])
        names += [name] if len(name) >= 20 else []
    letters = "abcdefghijklmnopqrstuvwxyz"
    alphabets = (letters + letters.upper() + "0123456789+/", letters + "0123456789", letters.upper() + "234567")
    keys = ["".join(rng.choices(alphabets[i % 3], k=rng.randint(20, 48))) + "7" for i in range(90)]
    got = secrets.find_secrets(_documents(spark, [f"see {x} here" for x in names + keys])).where("n_random > 0").collect()
    found = {r["doc_id"] for r in got}
    assert sum(i < len(names) for i in found) <= len(names) // 100
    assert sum(i >= len(names) for i in found) >= 0.9 * len(keys)


def test_known_secrets_match_plain_regular_expressions(spark):
    # Random arrangements of made-up pieces; one text has more hits than are gathered at once.
    assign = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
    pieces = ["password", "Token", "api_key", "=", ": ", "'", '"', " ", "é𝄞", "\n", "hunter2x", "AKIA", "Q7" * 7, "0a" * 16, "f", ".", "-"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(400)] + ["".join(rng.choices(pieces, k=8000))]
    for row in secrets.find_secrets(_documents(spark, texts)).collect():
        text = texts[row["doc_id"]]
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m.group(2)) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 32]
        listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in sorted(spans))
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), text[:300]
        added = [tuple(map(int, x.split(":")[1:])) for x in row["spans"].split(",") if x.startswith("random")]
        assert not any(a < end and start < b for a, b in added for start, _, end in spans)


def test_toxicity_on_unseen_documents(spark):
    rng = random.Random(6)
    texts = [_text(i, 60) + (" vilest" + rng.choice("abc") + " " + _text(i + 999, 20) if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    documents = _documents(spark, [*texts, None, ""])
    model = toxicity.fit_toxicity(documents, labels)
    got = {r["doc_id"]: r["j"] for r in documents.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("j")).collect()}
    assert all((got[i]["score"] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    start, end = map(int, got[300]["spans"].split(":"))
    assert texts[300][start:end].startswith("vilest")
    assert got[400]["score"] == got[401]["score"] == 0


def test_nearest_codes_match_brute_force(spark):
    rng = random.Random(8)
    vectors = [(i, [rng.choice((-1.0, 1.0)) for _ in range(20)]) for i in range(150)]
    vectors += [(200 + i, vectors[0][1]) for i in range(15)] + [(300, None), (None, vectors[1][1])]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = code_search.nearest_codes(rows, rows.where("vec_id % 20 = 0"), 5)
    found = {(r["query_id"], r["rank"]): (r["distance"], r["vec_id"]) for r in got.collect()}
    known = {i: v for i, v in vectors if i is not None and v is not None}
    want = {}
    for q in known:
        if q % 20 == 0:
            near = sorted((sum(a != b for a, b in zip(known[q], v, strict=True)), i) for i, v in known.items() if i != q)
            want |= {(q, k): x for k, x in enumerate(near[:5], 1)}
    assert found == want


def test_nearest_codes_across_blocks_match_brute_force(spark):
    rng = np.random.default_rng(3)
    # More than one 64-bit number a code; half of the vectors are near others.
    signs = rng.choice((-1.0, 1.0), (900, 70))
    signs[450:] = signs[:450] * rng.choice((-1.0, 1.0), (450, 70), p=(0.05, 0.95))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(signs)], "vec_id long, embedding array<float>")
    got = code_search.nearest_codes(rows, rows.where("vec_id % 20 = 0"), 4, block_codes=250).collect()
    want = set()
    for q in range(0, 900, 20):
        near = sorted((int((signs[q] != v).sum()), i) for i, v in enumerate(signs) if i != q)
        want |= {(q, rank, i, d) for rank, (d, i) in enumerate(near[:4], 1)}
    assert {tuple(r) for r in got} == want


def test_lookups_stay_few_where_an_index_is_large():
    """A query of a hundred thousand codes compares itself with a part of them only."""
    rows = np.random.default_rng(5).integers(0, 1 << 16, (100_000, 4)).astype(np.uint16)
    index, limit = code_search.WordIndex(rows, 4), np.full(50, 64)
    found = [x for at in range(4) for x in index.within(rows[:50], at, np.array([0], np.uint16), limit)]
    assert sum(len(query) for query, _, _ in found) < 50 * 50
    assert {(q, c) for query, code, distance in found for q, c in zip(query[distance == 0], code[distance == 0])} == {
        (i, i) for i in range(50)}


def test_page_language_uses_text_and_other_evidence(spark):
    words = {"xx": ["blor", "wemp", "tisk"], "yy": ["auno", "eila", "ouni"]}
    texts = [(i, " ".join(random.Random(i).choices(words[c], k=40)), c) for i, c in enumerate(["xx", "yy"] * 20)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    pages = [(i, f"https://{c}.example.{c}/{i}", f'<html lang="{c}"><script>auno</script><p>{t[:60]}</p>') for i, t, c in texts]
    pages += [(90, "https://yy.example.yy/", '<html lang="yy"></html>'), (91, None, None)]
    got = {r["page_id"]: r["lang"] for r in language.page_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), documents).collect()}
    assert {i: c for i, _, c in texts} | {90: "yy"} == {i: c for i, c in got.items() if i != 91}
