"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Re-links neighbours of each node to the smallest id among them and the node.

    With ``larger_only`` this moves the neighbours above the node, else
    those below it and the node itself.  Either keeps components as they are.
    """
    if larger_only:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = F.col("b") > F.col("a")
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        moved = F.lit(True)
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("root"))
    linked = around.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger_only:
        linked = linked.union(smallest.select("a", F.col("root").alias("b")))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of an edge ``(a, b)``; the component is its smallest node.

    Alternates two re-linking steps until every node hangs directly on the
    smallest of its component, which takes few rounds even for long chains.
    Each round is written to the checkpoint folder.
    """
    edges, before = edges.select("a", "b").where("a != b").distinct(), None
    while True:
        edges = cut_lineage(_to_smallest(_to_smallest(edges, larger_only=True), larger_only=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.union(edges.select("b", "b").distinct())
        before = now
