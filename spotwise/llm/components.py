"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwise.llm.texts import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns a and b) to the smallest node of its
    component: columns node and root.

    Alternating large-star and small-star steps hang every node under ever smaller
    neighbours and end after a number of steps logarithmic in practice. Each step is a
    partial aggregation and a join, so a node with very many neighbours is no burden.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        links = cut_lineage(
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .filter("a <> b")
            .distinct()
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
