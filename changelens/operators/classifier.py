"""A bot/human classifier of change events with Spark ML.

Features come from the payload without its ``bot`` flag: the user name's
shape (ends or contains 'bot', an IP address, digits), the comment's shape
(automated markers, length), the kind of change (type, namespace, minor,
patrolled, size of the byte change) and per-user activity (events and share
of minor edits), which is computed from the data itself. Training and
scoring are distributed Spark ML stages, so the model grows with the data
without leaving the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.functions.predicates import is_ip_address, strip_space

NUMERIC = [
    "name_ends_bot", "name_has_bot", "name_is_ip", "name_digits", "name_len",
    "comment_auto", "comment_has_bot", "comment_len", "minor_f", "patrolled_f", "namespace_f",
    "abs_delta", "has_length", "user_events_log", "user_minor_share",
]
CATEGORICAL = ["type_c", "wiki_c"]
FIELDS = ["bot", "user", "comment", "type", "wiki", "namespace", "minor", "patrolled", "length"]


def features(events: DataFrame) -> DataFrame:
    """Feature columns of parsed events (``user`` must be non-null)."""
    name = F.lower(strip_space("user"))
    comment = F.coalesce(F.col("comment"), F.lit(""))
    delta = F.col("length.new") - F.col("length.old")
    per_user = events.groupBy("user").agg(
        F.log1p(F.count(F.lit(1))).alias("user_events_log"),
        F.avg(F.coalesce(F.col("minor"), F.lit(False)).cast("double")).alias("user_minor_share"),
    )
    df = events.join(per_user, "user", "left")
    return df.select(
        "*",
        name.endswith("bot").cast("double").alias("name_ends_bot"),
        name.contains("bot").cast("double").alias("name_has_bot"),
        is_ip_address("user").cast("double").alias("name_is_ip"),
        F.length(F.regexp_replace(F.col("user"), r"[^0-9]", "")).cast("double").alias("name_digits"),
        F.length("user").cast("double").alias("name_len"),
        (F.lower(comment).contains("automated") | F.lower(comment).contains("[bot]")).cast("double").alias("comment_auto"),
        F.lower(comment).contains("bot").cast("double").alias("comment_has_bot"),
        F.log1p(F.length(comment)).cast("double").alias("comment_len"),
        F.coalesce(F.col("minor").cast("double"), F.lit(-1.0)).alias("minor_f"),
        F.coalesce(F.col("patrolled").cast("double"), F.lit(-1.0)).alias("patrolled_f"),
        F.coalesce(F.col("namespace").cast("double"), F.lit(-1.0)).alias("namespace_f"),
        F.coalesce(F.log1p(F.abs(delta)).cast("double"), F.lit(-1.0)).alias("abs_delta"),
        delta.isNotNull().cast("double").alias("has_length"),
        F.concat(F.lit("t:"), F.coalesce(F.col("type"), F.lit(""))).alias("type_c"),
        F.concat(F.lit("w:"), F.coalesce(F.col("wiki"), F.lit(""))).alias("wiki_c"),
    )


def pipeline(seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_v" for c in CATEGORICAL], outputCol="features",
                                handleInvalid="keep")
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=seed)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit(labelled: DataFrame, seed: int = 7, max_rows: int = 1_000_000) -> PipelineModel:
    """Train on feature rows with a boolean ``bot`` label.

    About ``max_rows`` of them are used, chosen by a hash of partition and
    offset: boosting reads its rows many times, and more add little.
    """
    share = min(1.0, max_rows / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return pipeline(seed).fit(chosen.withColumn("label", F.col("bot").cast("double")))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``bot_probability`` and ``predicted_bot`` (probability >= 0.5)."""
    scored = model.transform(rows)
    prob = vector_to_array("probability")[1]
    return scored.withColumn("bot_probability", prob).withColumn(
        "predicted_bot", F.col("bot_probability") >= 0.5
    )
