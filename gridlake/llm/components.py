"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.session import cut_lineage

MOST_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has the long columns a and b, in either direction; nodes without an
    edge to another one are left out.  Returns node and component.  Every round ties
    the larger neighbours of each node, then the smaller ones, to the smallest node
    near it, which shortens all paths at once; the rounds grow with the logarithm of
    the longest path.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    for _ in range(MOST_ROUNDS):
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smaller, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(small.where("a <> b").distinct())
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
