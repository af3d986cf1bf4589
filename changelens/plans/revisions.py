"""Chains of revisions, each linked to the one it replaced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.operators.components import materialize
from changelens.operators.scratch import temporary_tables
from changelens.sources.events import parsed_events


def chain_places(revisions: DataFrame) -> DataFrame:
    """Add to each revision its chain's first revision, its place in the chain, gap and followers.

    ``revisions`` has wiki, revision (unique per wiki) and parent. A revision follows its parent if that is a lower
    revision of the wiki in the table; otherwise it starts a chain, with a gap if it names a parent.
    The places come from pointer jumping: each round doubles the distance that a revision looks back, so
    a chain of n revisions takes log2(n) rounds, and revisions that have reached their start take no part in later ones.
    """
    with temporary_tables(revisions.sparkSession) as save:
        parents = revisions.select("wiki", F.col("revision").alias("parent"), F.lit(True).alias("_known"))
        followed = F.coalesce(F.col("_known") & (F.col("parent") < F.col("revision")), F.lit(False))
        links = save(revisions.join(parents, ["wiki", "parent"], "left").select("wiki", "revision", "parent", followed.alias("follows")))
        # Each pointer leads ``steps`` revisions back; ``settled`` ones lead to the start of the chain.
        settled = [links.where("not follows").select("wiki", "revision", F.col("revision").alias("back"), F.lit(0).cast("long").alias("steps"))]
        open_ = links.where("follows").select("wiki", "revision", F.col("parent").alias("back"), F.lit(1).cast("long").alias("steps"))
        while not open_.isEmpty():
            done = reduce(DataFrame.unionByName, settled).withColumn("ended", F.lit(True))
            targets = done.unionByName(open_.withColumn("ended", F.lit(False))).select(
                "wiki", F.col("revision").alias("back"), F.col("back").alias("further"), F.col("steps").alias("more"), "ended")
            moved = save(open_.join(targets, ["wiki", "back"]).select(
                "wiki", "revision", F.col("further").alias("back"), (F.col("steps") + F.col("more")).alias("steps"), "ended"))
            settled.append(moved.where("ended").drop("ended"))
            open_ = moved.where("not ended").drop("ended")
        followers = links.where("follows").groupBy("wiki", F.col("parent").alias("revision")).agg(F.count(F.lit(1)).alias("followers"))
        out = links.join(reduce(DataFrame.unionByName, settled), ["wiki", "revision"]).join(followers, ["wiki", "revision"], "left")
        return materialize(out.select(
            "wiki", "revision", "parent", F.col("back").alias("chain"), (F.col("steps") + 1).alias("place"),
            (~F.col("follows") & F.col("parent").isNotNull()).alias("gap"), F.coalesce("followers", F.lit(0)).cast("long").alias("followers")))


def revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edit's place in the chain of edits it continues, with gaps (a replaced revision is missing) and forks."""
    events = parsed_events(spark, data_dir, fields=["type", "wiki", "revision"]).where(F.col("type").isin("edit", "new"))
    rows = events.select("wiki", F.col("revision.new").alias("revision"), F.col("revision.old").alias("parent"),
                         "record_time", "partition", "offset").dropna(subset=["wiki", "revision"])
    first = F.min(F.struct("record_time", "partition", "offset", "parent")).alias("first")
    return chain_places(rows.groupBy("wiki", "revision").agg(first).select("wiki", "revision", F.col("first.parent").alias("parent")))
