"""Clustering, whitening and the URL filter against brute-force versions, on small rows with odd ones among them."""

import hashlib
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from changelens.llm.clustering import cluster_vectors, nearest, pivot_pairs
from changelens.llm.url_filter import RULES, calibrate, judge_urls, log_ratios, url_scores
from changelens.llm.whitening import polar_factor, principal_components, whiten_embeddings

ODD = [(9001, None), (9002, []), (9003, [1.0, 2.0]), (9004, [1.0, None, 2.0, 3.0]), (9005, [1.0, float("nan"), 2.0, 3.0]),
       (9006, [float("inf"), 1.0, 2.0, 3.0]), (9007, [1e30, 1.0, 2.0, 3.0])]


def _embeddings(spark, vectors):
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)] + ODD
    # Extra columns named like the operators' own.
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns(
        {"x": F.lit("extra"), "cluster": F.lit(7), "component": F.lit(7), "part": F.lit(7)})


def _vectors(seed, n, spread=1.0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, 4)) * 3
    vectors = centres[rng.integers(0, 5, n)] + rng.normal(size=(n, 4)) * spread
    return np.vstack([vectors, vectors[:n // 4], np.repeat(vectors[:1], n // 4, 0)])


def _k_means(x, ids, k, rounds):
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = [tuple(x[i]) for i in order[:k]]

    def assign():
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for v in x]
        return [j for _, j in found], [d for d, _ in found]

    for _ in range(rounds):
        labels, _ = assign()
        for j in range(len(centroids)):
            members = [v for v, label in zip(x, labels) if label == j]
            if members:
                centroids[j] = tuple(sum(column) // len(members) for column in zip(*members))
    return centroids, *assign()


@pytest.mark.parametrize("n", [3, 200])
def test_clusters_equal_plain_k_means(spark, n):
    vectors = _vectors(n, n, 0.3)
    x = np.floor(vectors * 256).astype(int).tolist()
    centroids, labels, distances = _k_means(x, range(len(x)), 12, 4)
    got = cluster_vectors(_embeddings(spark, vectors), 12, 4, 4, pairs=3).toPandas().sort_values("vec_id")
    assert got.vec_id.tolist() == list(range(len(x)))
    assert got.cluster.tolist() == labels and got.distance.tolist() == distances
    assert set(got.inertia) == {sum(distances)}
    sums = Counter()
    for label, d in zip(labels, distances):
        sums[label] += d
    assert got.cluster_inertia.tolist() == [sums[label] for label in labels]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert got.centroid_sha256.tolist() == [digests[label] for label in labels]


def test_pivot_bounds_spare_distances_and_keep_ties():
    x = np.floor(_vectors(1, 4000, 0.2) * 256).astype(np.int64)
    centroids = np.vstack([x[:30], x[:10]])  # the last ten tie with the first
    pivots = pivot_pairs(centroids)
    to_pivots = np.sqrt(((x[:, None] - pivots[None]) ** 2).sum(2).astype(float))
    cluster, distance, computed = nearest(x, to_pivots, centroids, pivots)
    exact = ((x[:, None] - centroids[None]) ** 2).sum(2)
    assert (cluster == exact.argmin(1)).all() and (distance == exact.min(1)).all()
    assert computed < exact.size / 4


def test_empty_embeddings_give_no_clusters_and_no_components(spark):
    empty = spark.createDataFrame(ODD[:2], "vec_id long, embedding array<double>")
    assert cluster_vectors(empty).count() == 0
    assert whiten_embeddings(empty).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten_embeddings(one).count() == 0  # no variance


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0], [3, 3, 3, 1, 1, 1], [1e8, 1, 1e-3, 0, 0, 0], [2] * 6, [1, 1 + 1e-9, 0, 0, 0, 0]])
def test_principal_components_are_the_leading_eigenvectors(values):
    q = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))[0]
    v = (q * values) @ q.T
    v = (v + v.T) / 2
    got, vectors = principal_components(v, 4)
    expected = sorted((e for e in values if e > 1e-12 * max(values)), reverse=True)[:4]
    assert np.allclose(got, expected, rtol=1e-6, atol=1e-12 * max(values))
    assert np.allclose(v @ vectors, vectors * got, atol=1e-13 * max(values) * 6)
    assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-13)


def test_polar_factor_is_the_sign_of_the_eigenvalues():
    q = np.linalg.qr(np.random.default_rng(4).normal(size=(5, 5)))[0]
    values = np.array([3.0, 1e-6, -1e-9, -2.0, 1.0])
    assert np.allclose(polar_factor((q * values) @ q.T), (q * np.sign(values)) @ q.T, atol=1e-6)


def test_whitening_equals_a_dense_computation(spark):
    vectors = _vectors(5, 300)
    x = np.floor(vectors * 256)
    fit = np.unique(x, axis=0)
    v = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(v)
    got = whiten_embeddings(_embeddings(spark, vectors), 3).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 3 * len(x) and set(got.n) == {len(fit)} and got.identity_error.max() < 1e-9
    deviation = ((len(fit) * x - fit.sum(0)) ** 2).sum(1).astype(int)
    for c in (1, 2, 3):
        part = got[got.component == c]
        expected = (x - fit.mean(0)) @ axes[:, -c] / np.sqrt(values[-c])
        sign = np.sign(expected @ part.whitened)
        assert np.allclose(part.whitened, sign * expected, atol=1e-9)
        assert np.allclose(part.explained, values[-c] / np.trace(v))
        assert part.deviation.tolist() == deviation.tolist()


# Made-up URLs for the test.
URLS = (["http://good.org/fr/%d" % i for i in range(60)] + ["https://WWW.shop.net/buy/%d" % i for i in range(60)]
        + ["http://a.example.com/fr/%d" % i for i in range(20)] + ["https://b.shop.com/buy/%d?x=1" % i for i in range(20)]
        + [None, "", "no scheme", "http://", "http://example.net", "http://EXAMPLE.net/en/a?b#c", "http://sub.example.net/en/",
           "http://notexample.net/en/1", "x://y://z/p", "http://é.org/fr/\u00fc\n1", "http://long.com/" + "ab" * 50_000])


def _plain_scores(learned, judged, order, prior):
    counts = {label: Counter() for label in (0, 1)}
    for url, label in learned:
        text = "\x02" * order + url
        for i in range(order, len(text)):
            for k in range(order + 1):
                counts[label][text[i - k:i + 1]] += 1
                counts[label][text[i - k:i], "context"] += 1

    def p(label, context, char):
        if context is None:
            return 1 / 256
        shorter = p(label, context[1:] if context else None, char)
        return (counts[label][context + char] + prior * shorter) / (counts[label][context, "context"] + prior)

    out = {}
    for url in judged:
        text = "\x02" * order + url
        ratios = [math.log(p(1, text[i - order:i], text[i])) - math.log(p(0, text[i - order:i], text[i]))
                  for i in range(order, len(text))]
        out[url] = sum(ratios) / len(ratios)
    return out


def test_url_scores_equal_a_plain_markov_model(spark):
    learned = [(u, i % 2) for i, u in enumerate(URLS[:150])]
    judged = [u for u in URLS[100:-1] if u]
    rows = [(i, u, label, False) for i, (u, label) in enumerate(learned)] + [(1000 + i, u, None, True) for i, u in enumerate(judged)]
    frame = spark.createDataFrame(rows, "row long, url string, label int, judged boolean")
    expected = _plain_scores(learned, judged, 2, 1.5)
    got = {r["row"]: r["score"] for r in url_scores(frame, 2, 1.5).collect()}
    assert {row: pytest.approx(expected[u]) for row, u, _, asked in rows if asked} == got


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "row", 1.0) for i, u in enumerate(URLS)] + [(0, URLS[0], "row", 1.0)],
                                  "page_id long, url string, host string, score double")
    got = judge_urls(pages).toPandas().sort_values("page_id")
    assert len(got) == len(URLS) + 1
    got = got.drop_duplicates("page_id").set_index("page_id")
    places = {u: i for i, u in enumerate(URLS)}

    def row(url):
        r = got.loc[places[url]]
        return r.host, r.path, None if pd.isna(r.rule) else r.rule, r.verdict

    assert row("http://good.org/fr/3") == ("good.org", "/fr/3", "org/fr/", "allow")
    assert row("https://WWW.shop.net/buy/3") == ("www.shop.net", "/buy/3", "net/", "block")
    assert row("http://EXAMPLE.net/en/a?b#c") == ("example.net", "/en/a", "example.net/en/", "allow")
    assert row("http://sub.example.net/en/")[2] == "example.net/en/"
    assert row("http://notexample.net/en/1")[2:] == ("net/", "block")
    assert row("http://example.net")[:3] == ("example.net", "", None)
    assert row("x://y://z/p")[:3] == ("y:", "//z/p", None)
    assert row("http://é.org/fr/\u00fc\n1")[:3] == ("é.org", "/fr/\u00fc\n1", "org/fr/")
    for empty in (None, "", "no scheme", "http://"):
        assert row(empty)[:3] == ("", "", None)
    # URLs without a rule follow the ones they resemble.
    assert {row(u)[3] for u in URLS[120:140]} == {"allow"} and {row(u)[3] for u in URLS[140:160]} == {"block"}
    assert judge_urls(pages.where("false"), RULES).count() == 0


def test_threshold_lies_between_the_classes(spark):
    scores = spark.createDataFrame([(0, -1.0), (0, -0.5), (1, 0.3), (1, 0.9)], "label int, score double")
    assert -0.5 < calibrate(scores) <= 0.3
    assert calibrate(scores.where("label = 1")) == 0.0


def test_log_ratios_of_windows_never_learned_are_zero(spark):
    counts = spark.createDataFrame([("abc", 0, 0)], "window string, good long, bad long")
    assert log_ratios(counts, 2).first()["ratio"] == pytest.approx(0.0)
