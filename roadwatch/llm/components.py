"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.storage import discard, stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionAll(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    return (down.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
            .unionAll(least.select("node", "least")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node is linked to: node, component.  ``edges`` has long columns a and b.

    Nodes without an edge to another are left out.
    """
    edges = stored(edges.where("a != b").distinct(), "edges")
    before = None
    while True:
        before_step = edges
        edges = stored(_small_star(_large_star(edges)).where("a != b").distinct(), "edges")
        discard(before_step)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)")),
                        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "component")
        before = now
