"""Mixing sources to target weights with whole documents, by pivotal dependent rounding.

Every document of a source should be copied the same number of times, rarely a
whole number. Its whole part is taken as it is; the fractional parts are rounded
in pairs: two documents trade words at random, keeping their expected copies
and the words they hold together, until one of them has no fraction left. The
other goes on to the next pair. Groups of a few hundred documents are settled
in parallel, and the one left over from each group meets the others in the next
level of a reduction tree. A source so ends within one document of its target.
Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.operators.components import materialize

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of the corpus, and the most copies of a source.
SHARE, MOST_COPIES = 1.5, 2.0
GROUP = 256
_UNIT = "struct<rank: bigint, doc_id: bigint, size: bigint, source_size: bigint, target: double, whole: bigint, part: double>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Target words per source: source, source_size, n_docs, target.

    Sources share ``share`` of all words by weight, none more than ``most`` times its own
    size; what they can't take is shared again by weight. Sources are sorted by how soon
    they fill up, so the level at which the rest is shared follows from running sums.
    The windows hold one row per source.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    index = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    rows = sums.withColumn("weight", F.get(F.array(*map(F.lit, weights)), index % len(weights)))
    rows = rows.withColumn("most", F.col("source_size") * most).withColumn("fills", F.col("most") / F.col("weight"))
    order = Window.orderBy("fills", F.col("source").isNull(), "source")
    whole, before = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("level", (
        F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The first source that doesn't fill up sets the level for all after it.
    level = F.min_by("level", F.when(F.col("fills") >= F.col("level"), F.col("fills"))).over(whole)
    return rows.withColumn("common", level).select(
        "source", "source_size", "n_docs",
        F.coalesce(F.least("most", F.col("common") * F.col("weight")), F.col("most")).alias("target"))


def _chance(a: Column, b: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), a["doc_id"], b["doc_id"], a["size"], b["size"]), F.lit(1 << 52)) / float(1 << 52)


def _duel(state: Column, b: Column, seed: int) -> Column:
    """Trade words between the held document and the next until one of them is settled."""
    a = state["held"]
    up = F.least(a["size"] * (1 - a["part"]), b["size"] * b["part"])
    down = F.least(a["size"] * a["part"], b["size"] * (1 - b["part"]))
    rises = F.coalesce(_chance(a, b, seed) < F.try_divide(down, up + down), F.lit(True))
    a_settles = F.when(rises, a["size"] * (1 - a["part"]) <= b["size"] * b["part"]).otherwise(
        a["size"] * a["part"] <= b["size"] * (1 - b["part"]))
    moved = F.when(rises, up).otherwise(-down)
    settled = F.when(a_settles, a.withField("part", F.when(rises, 1.0).otherwise(0.0))).otherwise(
        b.withField("part", F.when(rises, 0.0).otherwise(1.0)))
    held = F.when(a_settles, b.withField("part", b["part"] - moved / b["size"])).otherwise(
        a.withField("part", a["part"] + moved / a["size"]))
    return F.when(a.isNull(), F.struct(b.alias("held"), state["done"].alias("done"))).otherwise(
        F.struct(held.alias("held"), F.concat(state["done"], F.array(settled)).alias("done")))


def mix_sources(sizes: DataFrame, seed: int = 7) -> DataFrame:
    """Copies of every document: doc_id, size, source_size, target, taken (words, repeats counted).

    ``sizes`` needs doc_id, source and size (words, 0 or more). A null source is a source of
    its own. Documents without words are never taken. The same input gives the same mix.
    """
    sizes = materialize(sizes.select(F.col("doc_id").cast("long"), "source", F.col("size").cast("long")))
    targets = materialize(source_targets(sizes)).withColumnRenamed("source", "name")
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["name"])).withColumn("copies", copies)
    groups = F.ceil(F.col("n_docs") / GROUP)
    unit = F.struct(
        (-F.col("size")).alias("rank"), "doc_id", "size", "source_size", "target",
        F.floor("copies").alias("whole"), (F.col("copies") - F.floor("copies")).alias("part")).cast(_UNIT)
    units = rows.select("source", F.pmod(F.xxhash64("doc_id", "size"), groups).alias("group"), unit.alias("unit"))
    empty = units.where("unit.size = 0").select("unit")
    units = units.where("unit.size > 0")
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    width, settled = -(-most // GROUP), [empty]
    start = F.struct(F.lit(None).cast(_UNIT).alias("held"), F.array().cast(f"array<{_UNIT}>").alias("done"))
    while True:
        level = units.groupBy("source", "group").agg(F.sort_array(F.collect_list("unit")).alias("units"))
        level = materialize(level.select("source", "group", F.aggregate(
            "units", start, lambda state, b: _duel(state, b, seed)).alias("end")))
        settled.append(level.select(F.explode("end.done").alias("unit")))
        units = level.select("source", F.floor(F.col("group") / GROUP).alias("group"), F.col("end.held").alias("unit"))
        if width <= 1:
            break
        width = -(-width // GROUP)
    out = units.select("unit")
    for part in settled:
        out = out.unionByName(part)
    taken = F.col("unit.size") * (F.col("unit.whole") + F.round("unit.part").cast("long"))
    return out.select("unit.doc_id", "unit.size", "unit.source_size", "unit.target", taken.alias("taken"))


def word_counts(documents: DataFrame) -> DataFrame:
    """doc_id, source and size: the number of words, runs of anything but ASCII white space; 0 for a null text."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return documents.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents of the corpus to the sources' target weights; see mix_sources."""
    return mix_sources(word_counts(spark.read.parquet(f"{data_dir}/documents.parquet")))
