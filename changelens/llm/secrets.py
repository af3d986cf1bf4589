"""Credentials in texts: known forms by pattern, unknown ones by tests of randomness.

Keys and tokens are random strings in some encoding; words, names and paths are
not. Each run of encoding characters that mixes letters and digits is judged from
both sides:

* Could it be random? It is read in the smallest alphabet that fits it and tested
  three ways: are the symbols uniform (chi-squared), do high and low ones alternate
  by chance (runs test), and are neighbours uncorrelated.
* Could it be an ordinary name? Its neighbouring symbols are compared with those in
  the words of the whole corpus and in common parts of names. Names are made of words, so their neighbours are
  common ones; random symbols meet in ways that words avoid.

It is reported if the first is not rejected and the second is. Longer strings give
stronger tests, so both decisions are made within classes of length, each at the same
false-discovery rate over the whole corpus.

Everything runs as SQL expressions over whole texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.operators.components import materialize

#: Known forms, in the order in which ties are listed.
ASSIGN = r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
#: Runs of encoding characters long enough to test. Runs that take part in an assignment match as a whole with it.
ENCODED = rf"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]*?{ASSIGN}|[A-Za-z0-9+/_-]{{20,}})"
#: A run that holds one of these overlaps a known form.
KNOWN = "[0-9a-f]{32}|AKIA[A-Z0-9]{12}"
#: Encodings from the smallest alphabet to the largest.
ALPHABETS = {
    r"^[0-9a-f]+$": "0123456789abcdef",
    r"^[0-9A-F]+$": "0123456789ABCDEF",
    r"^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    r"^[0-9a-z]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Share of false rejections among all, and the lengths at which classes begin.
FALSE_REJECTIONS = 0.01
CLASSES = (20, 32, 64, 128)
#: Symbols whose neighbours are counted: any separator, any digit, and letters in either case.
SYMBOLS = "_0abcdefghijklmnopqrstuvwxyz"
#: Parts that names are often made of. A string is ordinary if it resembles either these or the corpus.
NAME_WORDS = """
access account action address admin array async avatar backup batch block body buffer build button cache cfg check class
client cluster color commit config copy count customer daily data date debug default delete display document download
edit email entry error event export factory field file filter final frame function get graph group handler header height
history hourly http id idx image img index info input item job json key label layer legacy level library limit link list
local log main map master member message metric mode model monthly name network next node num object offset order output
page partition path payment photo pixel policy process product profile project public query queue quick range read record
region report request result row sample schema search server service session shipping size slide snapshot source src
status stream style summary system table target task temp text theme thumb time title token topic tmp train type update
upload user util value vector version view weekly weight widget width wiki window word worker write xml year zone v1 v2
2014 2021 01 12
""".split()
_WORD_WEIGHT = 20
#: Share of neighbours that are taken to be arbitrary, and how much more names vary than independent neighbours would.
_ARBITRARY = 0.005
_DISPERSION = 8.0
_BINS = 8
_BLOCK = 256
_GRID = 20  # steps per power of ten in which p-values are counted


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times but compute it once."""
    return F.get(F.transform(F.array(value), use), 0)


def find_spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches: array of (start, kind, end, hit), in characters, end exclusive."""
    empty = F.array().cast("array<struct<start: int, kind: int, end: int, hit: string>>")
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        found = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["hit"].alias("hit"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(part["hit"].isNull(), state["found"]).otherwise(
            F.concat(state["found"], F.array(found))).alias("found"))

    # Spans are gathered in blocks: one growing list would be copied for every hit.
    def walk(all_parts: Column) -> Column:
        def block(state: Column, n: Column) -> Column:
            start = F.struct(state["at"].alias("at"), empty.alias("found"))
            return _let(F.aggregate(F.slice(all_parts, n * _BLOCK + 1, F.lit(_BLOCK)), start, step), lambda done: F.struct(
                done["at"].alias("at"), F.concat(state["blocks"], F.array(done["found"])).alias("blocks")))

        blocks = F.sequence(F.lit(0), F.floor((F.size(all_parts) - 1) / _BLOCK).cast("int"))
        none = F.array().cast("array<array<struct<start: int, kind: int, end: int, hit: string>>>")
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none.alias("blocks")), block, lambda state: F.flatten(state["blocks"]))

    return F.when(text.rlike(pattern), _let(parts, walk)).otherwise(empty)


def _tail(z: Column) -> Column:
    """Two-sided p-value of a standard normal value (Abramowitz and Stegun 26.2.17)."""
    weights = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    t = 1 / (1 + 0.2316419 * F.abs(z))
    total = sum((w * F.pow(t, F.lit(k + 1)) for k, w in enumerate(weights)), F.lit(0.0))
    return F.least(F.lit(1.0), 2 * total * F.exp(-z * z / 2) / (2 * 3.141592653589793) ** 0.5)


def _sum(values: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x))


def randomness(token: Column) -> Column:
    """p-value of the hypothesis that the symbols are random in the smallest alphabet that fits the string."""
    letters = F.lit(ALPHABETS[""])
    for pattern, symbols in list(ALPHABETS.items())[-2::-1]:
        letters = F.when(token.rlike(pattern), F.lit(symbols)).otherwise(letters)
    plain = F.translate(token, "-_", "+/")
    # Symbols as numbers from 0 to 1.
    values = _let(letters, lambda a: F.transform(
        F.split(plain, ""), lambda c: (F.instr(a, c) - 0.5) / F.length(a)))

    def battery(v: Column) -> Column:
        n = F.size(v).cast("double")
        squares = sum((F.pow(F.size(F.filter(v, lambda x, b=b: F.floor(x * _BINS) == b)), F.lit(2.0))
                       for b in range(_BINS)), F.lit(0.0))
        df = _BINS - 1
        spread = squares * _BINS / n - n
        uniform = (F.pow(spread / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / (2 / (9 * df)) ** 0.5
        high = F.size(F.filter(v, lambda x: x >= 0.5)).cast("double")
        pairs = F.arrays_zip(F.slice(v, F.lit(1), F.size(v) - 1).alias("a"), F.slice(v, F.lit(2), F.size(v) - 1).alias("b"))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] >= 0.5) != (p["b"] >= 0.5)))
        mean = 2 * high * (n - high) / n
        runs = F.try_divide(changes - mean, F.sqrt(mean * (mean - 1) / (n - 1)))
        serial = _let(_sum(v, lambda x: x) / n, lambda m: F.try_divide(
            _sum(pairs, lambda p: (p["a"] - m) * (p["b"] - m)), _sum(v, lambda x: (x - m) * (x - m)))) * F.sqrt(n)
        # A statistic that can't be computed means that all symbols are alike.
        least = F.least(F.when(uniform > 0, _tail(uniform)).otherwise(1.0),
                        F.coalesce(_tail(runs), F.lit(0.0)), F.coalesce(_tail(serial), F.lit(0.0)))
        return F.least(F.lit(1.0), 3 * least)

    return _let(values, battery)


def _folded(token: Column) -> Column:
    """The string in SYMBOLS; a capital that begins a word counts as a separator too."""
    parted = F.regexp_replace(token, "([a-z])([A-Z][a-z])", "$1_$2")
    return F.translate(F.lower(parted), "123456789+/-", "000000000___")


def neighbour_counts(texts: DataFrame) -> dict[str, int]:
    """How often each two symbols are neighbours in the words of all texts; at most one entry per pair of SYMBOLS.

    Longer words that mix letters and digits may be keys themselves and are left out. ``_`` stands for the ends of a word.
    """
    words = texts.select(F.explode(F.split(F.translate(F.lower("text"), "123456789", "0" * 9), "[^a-z0]+")).alias("word"))
    counts = words.where("word != ''").groupBy("word").count().where("length(word) < 8 or not contains(word, '0')")
    symbols = counts.select("count", F.split(F.concat(F.lit("_"), "word", F.lit("_")), "").alias("s"))
    pairs = symbols.select("count", F.explode(F.zip_with(
        F.slice("s", F.lit(1), F.size("s") - 1), F.slice("s", F.lit(2), F.size("s") - 1), lambda a, b: F.concat(a, b))).alias("pair"))
    return {r["pair"]: r["n"] for r in pairs.groupBy("pair").agg(F.sum("count").alias("n")).collect()}


def surprises(counts: dict[str, int]) -> tuple[list[float], float, float]:
    """How surprising each two neighbouring symbols are in names, by pair of SYMBOLS; with the mean and variance."""
    seen = Counter(counts)
    for word in NAME_WORDS:
        for a, b in pairwise(f"_{re.sub('[1-9]', '0', word)}_"):
            seen[a + b] += _WORD_WEIGHT
    firsts = Counter()
    for pair, n in seen.items():
        firsts[pair[0]] += n
    pairs = [a + b for a in SYMBOLS for b in SYMBOLS]
    chance = {p: _ARBITRARY / len(SYMBOLS) + (1 - _ARBITRARY) * seen[p] / max(firsts[p[0]], 1) for p in pairs}
    each = {p: -math.log(chance[p]) for p in pairs}
    total = sum(seen.values())
    mean = sum(n * each[p] for p, n in seen.items()) / total
    return [each[p] for p in pairs], mean, sum(n * (each[p] - mean) ** 2 for p, n in seen.items()) / total


def ordinariness(token: Column, models: list[tuple[list[float], float, float]]) -> Column:
    """p-value of the hypothesis that the string is a name as one of the models (see surprises) describes them."""

    def test(v: Column) -> Column:
        n = F.size(v) - 1
        pairs = F.zip_with(F.slice(v, F.lit(1), n), F.slice(v, F.lit(2), n), lambda a, b: a * len(SYMBOLS) + b)
        scores = []
        for each, mean, variance in models:
            table = F.split(F.lit(",".join(map(str, each))), ",").cast("array<double>")
            scores.append((_sum(pairs, lambda pair, table=table: F.get(table, pair)) - n * mean) / F.sqrt(n * variance * _DISPERSION))
        return _let(F.array_min(F.array(*scores)), lambda z: F.when(z > 0, _tail(z) / 2).otherwise(1.0))

    return _let(F.transform(F.split(_folded(token), ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1), test)


def _length_class(size: Column) -> Column:
    return sum(((size >= at).cast("int") for at in CLASSES[1:]), F.lit(0))


def _step(p: Column) -> Column:
    return F.floor(-F.log10(F.greatest(p, F.lit(1e-30))) * _GRID).cast("int")


def _rejection_levels(tested: DataFrame, test: str) -> Column:
    """Per class of length, the grid step from which on p-values of a test reject (Benjamini-Hochberg).

    p-values are counted on a logarithmic grid, so only a few hundred rows are ranked.
    """
    counts = tested.select(F.explode("tests").alias("t")).groupBy("t.size_class", F.col(f"t.{test}").alias("step")).count()
    order = Window.partitionBy("size_class").orderBy(F.desc("step"))
    ranked = counts.withColumn("rank", F.sum("count").over(order)).withColumn(
        "all", F.sum("count").over(Window.partitionBy("size_class")))
    passed = ranked.where(F.pow(F.lit(10.0), -F.col("step") / _GRID) <= FALSE_REJECTIONS * F.col("rank") / F.col("all"))
    levels = {r["size_class"]: r["step"] for r in passed.groupBy("size_class").agg(F.min("step").alias("step")).collect()}
    return F.array(*(F.lit(levels.get(k, 1 << 30)) for k in range(len(CLASSES))))


def _listing(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(documents: DataFrame) -> DataFrame:
    """Spans of credentials: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random.

    ``documents`` needs doc_id and text; a null text counts as empty. ``spans`` lists
    ``kind:start:end`` by start, in characters: the known forms, and random strings that none
    of them overlaps and that no ordinary name resembles. ``base_sha256`` is the checksum of the list of known forms alone.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(find_spans(text, ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 2)) >= 8)
    access = F.filter(find_spans(text, ACCESS, 1), lambda s: F.length(s["hit"]) >= 16)
    encoded = F.filter(find_spans(text, ENCODED, 3), lambda s: s["hit"].rlike("^[A-Za-z0-9+/_-]+$") & s["hit"].rlike("[0-9]")
                       & s["hit"].rlike("[A-Za-z]") & ~s["hit"].rlike(KNOWN))
    found = documents.select("doc_id", assigned.alias("assign"), access.alias("access"),
                             find_spans(text, HEX, 2).alias("hex"), encoded.alias("encoded"))
    known = found.withColumn("base", F.concat("assign", "access", "hex"))
    models = [surprises({}), surprises(neighbour_counts(documents))]
    tests = F.transform("encoded", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _length_class(F.length(s["hit"])).alias("size_class"),
        _step(randomness(s["hit"])).alias("random"), _step(ordinariness(s["hit"], models)).alias("ordinary")))
    place = "array<struct<start: int, kind: int, end: int>>"
    bare = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    tested = materialize(known.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]), bare.cast(place).alias("base"),
        tests.alias("tests")))
    random_from, ordinary_from = _rejection_levels(tested, "random"), _rejection_levels(tested, "ordinary")
    keys = F.filter("tests", lambda t: (t["random"] < F.get(random_from, t["size_class"]))
                    & (t["ordinary"] >= F.get(ordinary_from, t["size_class"])))
    random = F.transform(keys, lambda t: F.struct(
        t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end"))).cast(place)
    return tested.withColumn("random", random).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(_listing(F.col("base")), 256).alias("base_sha256"),
        _listing(F.concat("base", "random")).alias("spans"), F.size("random").cast("long").alias("n_random"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document of the corpus; see find_secrets."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
