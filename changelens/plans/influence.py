"""Influence of users and pages on each other: a random walk over who edits what."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.predicates import is_human
from changelens.operators.components import materialize
from changelens.operators.scratch import temporary_tables
from changelens.sources.events import parsed_events

DAMPING = 0.85
#: The scores are final when none has changed by more than this share in a round.
TOLERANCE = 1e-5


def influence(edits: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE, max_rounds: int = 200) -> DataFrame:
    """Scores of users and pages that give each other their score in proportion to the number of edits between them.

    ``edits`` has wiki, title and user, repeats counting. Returns kind ('user' or 'page'), wiki, name, links and score; the
    scores sum to 1. Users are linked to pages only, so each round renews one side from the other. A weight that
    follows the Chebyshev polynomials of the walk's spectrum carries each side beyond its new value, which takes
    a quarter of the rounds of plain repetition. Rounds join edges with one row per node and sum up before shuffling.
    """
    with temporary_tables(edits.sparkSession) as save:
        pairs = save(edits.groupBy("user", "wiki", "title").agg(F.count(F.lit(1)).alias("weight")))
        facts = [F.sum("weight").alias("total"), F.count(F.lit(1)).alias("links"), F.monotonically_increasing_id().alias("id")]
        users = save(pairs.groupBy("user").agg(*facts[:2]).select("*", facts[2]))
        pages = save(pairs.groupBy("wiki", "title").agg(*facts[:2]).select("*", facts[2]))
        count = users.count() + pages.count()
        edges = save(pairs.join(users.select("user", F.col("id").alias("u"), F.col("total").alias("user_total")), "user").join(
            pages.select("wiki", "title", F.col("id").alias("p"), F.col("total").alias("page_total")), ["wiki", "title"]).select(
            "u", "p", (damping * F.col("weight") / F.col("user_total")).alias("to_p"),
            (damping * F.col("weight") / F.col("page_total")).alias("to_u")))
        base = (1 - damping) / max(count, 1)
        scores = {side: nodes.select(F.col("id").alias(side), F.lit(1 / max(count, 1)).alias("score"), F.lit(1.0).alias("change"))
                  for side, nodes in (("u", users), ("p", pages))}
        changes = {"u": 1.0, "p": 1.0}
        omega, side, other = 1.0, "p", "u"
        for round_ in range(max_rounds if count else 0):
            received = edges.join(scores[other].select(other, "score"), other).groupBy(side).agg(
                F.sum(F.col(f"to_{side}") * F.col("score")).alias("received"))
            renewed = omega * (F.col("received") + base - F.col("score")) + F.col("score")
            scores[side] = save(scores[side].select(side, "score").join(received, side).select(
                side, renewed.alias("score"), (F.abs(renewed - F.col("score")) / F.greatest(F.abs("score"), F.lit(1e-300))).alias("change")))
            changes[side] = scores[side].agg(F.max("change")).first()[0]
            if max(changes.values()) <= tolerance:
                break
            omega = 1 / (1 - damping**2 / (2 if round_ == 0 else 4) * omega)
            side, other = other, side
        else:
            if count:
                raise RuntimeError("the scores did not settle")
        ranked_users = users.join(scores["u"].withColumnRenamed("u", "id"), "id").select(
            F.lit("user").alias("kind"), F.lit(None).cast("string").alias("wiki"), F.col("user").alias("name"), "links", "score")
        ranked_pages = pages.join(scores["p"].withColumnRenamed("p", "id"), "id").select(
            F.lit("page").alias("kind"), "wiki", F.col("title").alias("name"), "links", "score")
        return materialize(ranked_users.unionByName(ranked_pages))


def editor_page_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human users and pages by influence: users count for the pages they edit, and pages for their editors."""
    events = parsed_events(spark, data_dir, fields=["bot", "type", "wiki", "title", "user"], keep=())
    edits = events.where(is_human() & F.col("type").isin("edit", "new")).select("wiki", "title", "user").dropna()
    return influence(edits)
