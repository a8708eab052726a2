"""Connected components of a graph, by repeatedly pointing nodes at the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vitrine.sinks.intermediate import stored


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them and the node itself.

    Upward, the neighbours that are larger than the node; otherwise the smaller
    ones and the node itself. Both leave the components as they are.
    """
    if upward:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = edges.join(least, "a")
    if upward:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return tied.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with, of edges ``a``, ``b``.

    The number of passes grows with the logarithm of the longest chain. Nodes
    without an edge to another node are left out.
    """
    edges, before = stored(edges.toDF("a", "b").where("a != b").distinct(), "edges"), None
    while True:
        edges = stored(_stars(_stars(edges, upward=True), upward=False), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "component")
        before = now
