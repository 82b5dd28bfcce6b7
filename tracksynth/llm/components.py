"""Connected components of links between numbered nodes, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksynth.llm import tables


def _to_smallest(edges: DataFrame) -> DataFrame:
    """The smallest ``low`` of each ``high``. Partial minima keep a node with very many links small."""
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Returns (node, component) for every node of the links (a, b); a component is its smallest node.

    Each pass links the larger neighbours of every node with the smallest
    one, then the smaller neighbours likewise, until every component is a star
    around its smallest node. The number of passes grows with the logarithm of
    the longest chain. Links are stored after each pass. Nodes without a link
    to another node are left out.
    """
    edges = tables.stored(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    seen = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != seen:
        seen = now
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = _to_smallest(both).select("high", F.least("high", "least").alias("least"))
        larger = both.join(nearest, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        larger = tables.stored(larger.distinct(), "links")
        nearest = _to_smallest(larger)
        moved = larger.join(nearest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = tables.stored(moved.union(nearest.select("high", F.col("least").alias("low"))).distinct(), "links")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
