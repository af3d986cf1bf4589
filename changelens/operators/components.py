"""Connected components of an undirected graph with the large-star / small-star
rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014).

Each round is a few joins and grouped minima over the edge list, so it runs
as ordinary shuffles; a node of very high degree is handled by the map-side
combine of its minimum and the skew handling of the joins. The edge list is
written to the checkpoint folder after every round, which cuts the lineage and lets a lost
executor recompute only the current round. The number of rounds grows with
the logarithm of the graph size, not with its diameter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.operators.scratch import write_table
from changelens.session import scratch_path


def _canonical(edges: DataFrame) -> DataFrame:
    lo, hi = F.least("u", "v"), F.greatest("u", "v")
    return edges.where(F.col("u") != F.col("v")).select(lo.alias("u"), hi.alias("v")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    mins = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    out = both.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    lower = _both_ways(edges).where(F.col("v") < F.col("u"))
    mins = lower.groupBy("u").agg(F.min("v").alias("m"))
    leaves = lower.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centres = mins.select("u", F.col("m").alias("v"))
    return _canonical(leaves.unionByName(centres))


def materialize(df: DataFrame) -> DataFrame:
    """Write the frame once as a Parquet table in the shared checkpoint folder and
    read it back: the lineage is cut, a lost executor re-reads the table, and
    later passes scan columns instead of deserializing rows."""
    return _materialize_at(df)[0]


def _materialize_at(df: DataFrame) -> tuple[DataFrame, str]:
    path = scratch_path(df.sparkSession, f"materialized-{uuid.uuid4().hex}")
    write_table(df, path)
    return df.sparkSession.read.parquet(path), path


def _discard(df: DataFrame, path: str) -> None:
    """Delete a round table this job wrote itself and no longer reads."""
    jvm = df.sparkSession.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to its only centre and no node is both.

    Star forests are exactly the fixed points of the two rounds, so this is
    the exact convergence test, computed with one aggregation.
    """
    roles = edges.select(F.col("u").alias("node"), F.lit(0).alias("leaf")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(1).alias("leaf"))
    )
    per_node = roles.groupBy("node").agg(F.sum("leaf").alias("as_leaf"), F.count(F.lit(1)).alias("n"))
    bad = per_node.where((F.col("as_leaf") > 1) | ((F.col("as_leaf") == 1) & (F.col("n") > 1)))
    return bad.isEmpty()


def connected_components(edges: DataFrame, u: str = "u", v: str = "v", max_rounds: int = 100) -> DataFrame:
    """Component of every node that has an edge: ``node, component`` where the
    component is the smallest node id in it. Ids must be orderable (longs are
    cheapest); self-loops mark isolated nodes."""
    graph = edges.select(F.col(u).alias("u"), F.col(v).alias("v"))
    nodes = graph.select(F.col("u").alias("node")).unionByName(graph.select(F.col("v").alias("node"))).distinct()
    current, path = _materialize_at(_canonical(graph))
    for _ in range(max_rounds):
        if is_star_forest(current):
            break
        nxt, nxt_path = _materialize_at(_small_star(_large_star(current)))
        # The finished round's table is superseded; only the newest is read later.
        _discard(current, path)
        current, path = nxt, nxt_path
    else:
        raise RuntimeError("connected components did not converge")
    # A converged edge list is a set of stars (leaf, centre) with the centre the
    # smallest node of its component.
    labels = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
    labels = labels.unionByName(current.select(F.col("u").alias("node"), F.col("u").alias("component")))
    labels = labels.groupBy("node").agg(F.min("component").alias("component"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
