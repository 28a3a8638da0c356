"""Connected components of a graph given as an edge table, without moving it to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.storage import staged


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Return ``node`` and ``component`` (its smallest node) for each node of ``edges`` (``a``, ``b``).

    Edges with a null end and loops are ignored; repeated edges do no harm.
    Large-star and small-star steps alternate until every edge points at the
    smallest node of its component; the number of steps grows with the logarithm
    of the component's size.  A hub's edges are only ever aggregated or joined, so
    they can lie on many machines.  Each round's edges are staged.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    edges = staged(edges, name)
    before = None
    while True:
        both = edges.union(edges.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("found")).select("node", F.least("node", "found").alias("root"))
        # Large star: each larger neighbour of a node is linked to the node's smallest neighbour.
        large = edges.select(F.col("low").alias("node"), F.col("node").alias("other")).join(lowest, "node")
        large = large.select(F.col("other").alias("node"), F.col("root").alias("low")).distinct()
        # Small star: a node's smaller neighbours, and the node, are linked to the smallest of them.
        roots = large.groupBy("node").agg(F.min("low").alias("root"))
        small = large.join(roots, "node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        edges = staged(small.union(roots.select("node", F.col("root").alias("low"))).where("node != low").distinct(), name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select("node", F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
