"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapframe.warehouse.storage import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``links`` (``a``, ``b``).

    Every round links each node's neighbours to the smallest of them, first the larger neighbours and then the
    smaller ones, until nothing changes; the links are then stars around the roots. The rounds grow with the
    logarithm of the number of nodes. The smallest neighbour is an aggregate that combines before the
    shuffle, so a node with very many links is not gathered in one task. NULL nodes are left out.
    """

    def canonical(edges: DataFrame) -> DataFrame:
        return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def relink(edges: DataFrame, both_ways: bool) -> DataFrame:
        """Link the larger neighbours (or, one way, the smaller ones and the node) to the smallest neighbour."""
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
        least = ways.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        joined = ways.join(least, "a")
        if both_ways:
            return canonical(joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
        return canonical(moved.unionByName(least.withColumnRenamed("low", "b")))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())

    edges = freeze(canonical(links))
    before, after = None, state(edges)
    while after[0] and after != before:
        edges = freeze(relink(relink(edges, True), False))
        before, after = after, state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
