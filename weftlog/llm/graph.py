"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftlog.llm.common import materialise


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return materialise(edges.groupBy("a").agg(F.min("b").alias("low")), "components")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its lowest node.

    ``edges`` has longs ``a`` and ``b``.  Each round links every node's higher neighbours to
    its lowest one, then its lower neighbours likewise, until every component is a star.
    Rounds grow with the logarithm of the largest component.
    """
    edges = materialise(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
        both = edges.union(edges.select("b", "a"))
        low = _lowest_neighbour(both).withColumn("low", F.least("a", "low"))
        higher = materialise(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                             .distinct(), "components")
        low = _lowest_neighbour(higher)
        lower = higher.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialise(lower.union(low.select("a", "low")).distinct(), "components")
