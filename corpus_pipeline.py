"""From raw documents to a training mix: toxicity, repeated lines, near copies, benchmark passages, source weights.

Each stage takes what the one before it kept. ``run`` writes a stage's result as
Parquet below the shared checkpoint folder and reads it again for the next one,
so a lost executor costs at most the stage it was working on. Missing and repeated
document ids do no harm: rows are told apart by numbers of their own where needed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.contamination import remove_contaminated
from changelens.llm.line_dedup import remove_repeated_lines
from changelens.llm.mixing import mix_sources, word_counts
from changelens.llm.near_duplicates import near_duplicate_classes
from changelens.llm.toxicity import TOXIC_FROM, fit_toxicity, toxicity
from changelens.operators.components import materialize


def on_unique_ids(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Run a stage that tells documents apart by doc_id also where ids are missing or repeated.

    Then each row gets a number of its own for the time of the stage, and its doc_id back afterwards.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
        if ids.where("rows > 1 or doc_id is null").isEmpty():
            return stage(spark, docs, sf_dir)
        # Written first, since the numbers must not change when a task is run again.
        numbered = materialize(docs.select(F.struct("*").alias("_document"), F.monotonically_increasing_id().alias("doc_id")))
        others = [F.col("_document")[c].alias(c) for c in docs.columns if c != "doc_id"]
        kept = stage(spark, numbered.select("doc_id", *others), sf_dir)
        ids = numbered.select("doc_id", F.col("_document.doc_id").alias("_own_id"))
        back = kept.join(ids, "doc_id").drop("doc_id").withColumnRenamed("_own_id", "doc_id")
        return back.select(*docs.columns, *[c for c in kept.columns if c not in docs.columns])

    return run_stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half, by a model fitted on the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), model)["score"] < TOXIC_FROM)


@on_unique_ids
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    return remove_repeated_lines(docs)


@on_unique_ids
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id."""
    later = near_duplicate_classes(docs).where("class_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark passage was found."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@on_unique_ids
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with size, source_size, target and taken (words, repeats counted).

    These replace columns of the same names.
    """
    taken = mix_sources(word_counts(docs)).where("taken > 0")
    return docs.drop(*[c for c in taken.columns if c != "doc_id"]).join(taken, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir`` and return the training mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
