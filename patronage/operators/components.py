"""Connected components of a graph given as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.sources.files import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two long columns a and b; order, repeats and loops don't
    matter. Returns (node, component) for every node but the smallest of
    each component.
    Each step hangs the neighbours of every node onto their smallest one, first
    the larger neighbours, then the smaller ones, until nothing changes. The
    smallest neighbours are stored before they are joined, so that adaptive
    execution can split the partition of a node with very many links.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = _mark(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        low = stored(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low")), "low")
        edges = stored(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        low = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "low")
        edges = stored(
            edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low).distinct(),
            "links",
        )
        if (now := _mark(edges)) == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now


def _mark(edges: DataFrame) -> tuple:
    """Number and combined hash of the links: equal when a step changed nothing."""
    return tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
