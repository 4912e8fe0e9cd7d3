"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.operators.common import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of `links` (columns a, b of one orderable type, neither
    null) to the smallest node it can reach: columns node, root.

    Alternates two rewrites until the links no longer change: every node
    hands its larger neighbours, then its smaller ones, to the smallest node
    it knows. The number of links never grows, and long chains shrink by a
    constant factor in each turn. A node with very many neighbours is reduced
    by a combined minimum, never gathered. Nodes without links to others
    have no row; an empty table gives an empty result.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _smallest_neighbour(large)
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(small.union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
