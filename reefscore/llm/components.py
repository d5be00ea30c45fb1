"""Connected components of a graph that is too large for one machine.

Large-star and small-star steps alternate: each node's neighbours are handed to its smallest
neighbour until every component is a star around its smallest node.  A node's minimum is
aggregated before it is shuffled, and the joins that hand it on are splittable, so a hub does not
end up in one task.  They are merge joins, as nodes are too many to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefscore.sources.workspace import discard, materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step over edges (a > b)."""
    if large:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    near = edges.join(least.hint("merge"), "a")
    if large:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def _unsettled(edges: DataFrame) -> int:
    """How many nodes still have two smaller neighbours, or a smaller and a larger one; none if all is stars."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").count()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long), root being the component's smallest node.

    Null ends and loops are ignored; repeated edges change nothing; no edges give no rows.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "edges")
    while _unsettled(edges):
        before, edges = edges, materialize(_star(_star(edges, True), False), "edges")
        discard(before)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
