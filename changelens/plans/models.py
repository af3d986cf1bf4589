"""Reports built on models of the data: user co-edit clusters (graph
components) and a bot-flag classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.decode import is_json_object, parse_payloads
from changelens.functions.predicates import is_human
from changelens.operators import classifier
from changelens.operators.components import connected_components, materialize
from changelens.session import checkpoint_dir
from changelens.sources.events import parse_records, record_texts
from changelens.sources.tables import read_records


def coedit_edges(human_edits: DataFrame) -> DataFrame:
    """User-page edges (one per distinct user and (wiki, title)) with long node ids.

    Users and pages are numbered once and the numbering is checkpointed, so a
    recomputed task cannot renumber them. Pages are nodes of their own; two
    users are linked through a page they both edited, without listing every
    pair of its editors.
    """
    pairs = materialize(human_edits.select("user", "wiki", "title").distinct())
    users = materialize(pairs.select("user").distinct().withColumn("uid", F.monotonically_increasing_id() * 2))
    pages = materialize(pairs.select("wiki", "title").distinct()
                        .withColumn("pid", F.monotonically_increasing_id() * 2 + 1))
    edges = pairs.join(users, "user").join(pages, ["wiki", "title"]).select(F.col("uid").alias("u"), F.col("pid").alias("v"))
    return users, edges


def user_components(human_edits: DataFrame) -> DataFrame:
    """Per user: component (smallest user string linked to it) and size (users in it)."""
    users, edges = coedit_edges(human_edits)
    labels = connected_components(edges)
    per_user = users.join(labels, users["uid"] == labels["node"]).select("user", "component")
    summary = per_user.groupBy("component").agg(F.min("user").alias("component_user"), F.count(F.lit(1)).alias("size"))
    out = per_user.join(summary, "component")
    return out.select("user", F.col("component_user").alias("component"), "size")


def user_coedit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human users grouped into clusters linked by edits of the same pages."""
    checkpoint_dir(spark)
    events = parse_records(read_records(spark, data_dir), fields=["bot", "type", "wiki", "title", "user"], keep=())
    edits = events.where(is_human() & F.col("type").isin("edit", "new") & F.col("wiki").isNotNull()
                         & F.col("title").isNotNull() & F.col("user").isNotNull())
    return user_components(edits)


def labelled_and_unlabelled(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feature rows with a usable bot flag, and distinct records whose payload
    is a JSON object without one.

    The parsed rows and the feature rows are each checkpointed once, so the
    payloads are parsed a single time for indexing, training and scoring.
    """
    texts = record_texts(records, keep=("partition", "offset"))
    texts = texts.withColumn("_obj", is_json_object(F.col("json")))
    parsed = parse_payloads(texts, "json", fields=classifier.FIELDS).drop("json")
    parsed = parsed.where(F.col("user").isNotNull() | (F.col("bot").isNull() & F.col("_obj")))
    parsed = materialize(parsed.withColumn("user", F.coalesce("user", F.lit(""))))
    rows = materialize(classifier.features(parsed).drop("comment"))
    labelled = rows.where(F.col("bot").isNotNull() & (F.col("user") != ""))
    unlabelled = rows.where(F.col("bot").isNull() & F.col("_obj")).dropDuplicates(["partition", "offset"])
    return labelled, unlabelled


def bot_flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted bot flag for every record whose payload lacks a usable one."""
    checkpoint_dir(spark)
    labelled, unlabelled = labelled_and_unlabelled(read_records(spark, data_dir))
    model = classifier.fit(labelled)
    scored = classifier.score(model, unlabelled)
    return scored.select("partition", "offset", "bot_probability", "predicted_bot")
