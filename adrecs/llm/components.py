"""Connected components of a graph given as edges, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecs.llm.skew import spread_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns (node, component): each node of ``edges`` (a, b) with the smallest node it reaches.

    Each step moves every node's larger neighbours to the smallest node that it
    knows, and then links what a node is linked to with the smallest of them;
    the number of steps grows with the logarithm of a component's width.
    Minima are combined before rows move, and a hub's links are spread over
    many tasks.  Each step is written to the session's checkpoint folder, so a
    lost executor costs one step.  Self-loops and repeated edges are allowed; a
    null end drops its edge.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL")
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct().checkpoint()
    while True:
        known = links.select("to", F.col("to").alias("least")).union(links.select(F.col("node").alias("to"), F.col("to").alias("least")))
        least = known.groupBy("to").agg(F.min("least").alias("least"))
        moved = spread_join(links, least, "to", "node").select("node", F.col("least").alias("to")).distinct()
        parents = moved.groupBy("node").agg(F.min("to").alias("low"))
        # A node's other targets are linked to the smallest of them instead.
        rest = spread_join(moved, parents, "node", "to").where("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        following = parents.select("node", F.col("low").alias("to")).union(rest).distinct().checkpoint()
        # Finished when all links are stars: no node that is linked to is itself linked on, and each has one target.
        open_ends = following.join(following.select(F.col("to").alias("node")).distinct(), "node", "left_semi")
        if open_ends.isEmpty() and following.groupBy("node").count().where("count > 1").isEmpty():
            break
        links = following
    roots = following.select(F.col("to").alias("node")).distinct()
    singles = edges.where("a = b").select(F.col("a").alias("node")).distinct().join(following, "node", "left_anti")
    singles = singles.join(roots, "node", "left_anti")
    return following.select("node", F.col("to").alias("component")).union(roots.union(singles).select("node", "node"))
