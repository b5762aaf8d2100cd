"""Connected components of a distributed graph, with edges kept in Spark throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.session import shared_dir


def _point_to_least(edges: DataFrame, keep_self: bool) -> DataFrame:
    """Point every neighbour of a node (and the node, if asked) at its least neighbour."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    least = least.withColumn("least", F.least("src", "least"))
    moved = edges.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    if keep_self:
        moved = moved.union(least.select("src", F.col("least").alias("dst")))
    return moved.where("src != dst").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node of each edge end's connected component.

    ``edges`` has two columns of one orderable type, in either direction, repeated
    or not; rows with nulls are ignored.  Returns ``node, component`` for every node
    on an edge between two different nodes.  Alternates two steps that each replace a
    node's links by links to its least neighbour, so the number of passes grows with
    the logarithm of the longest path.  Each pass is checkpointed in the shared folder.
    """
    shared_dir(edges.sparkSession)
    edges = edges.toDF("src", "dst").where("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # only neighbours above the node move: the others have this edge from their own side
        least = both.groupBy("src").agg(F.min("dst").alias("least"))
        large = (edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
                 .join(least.withColumn("least", F.least("src", "least")), "src")
                 .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
        edges = _point_to_least(large.where("src != dst").distinct(), keep_self=True).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
