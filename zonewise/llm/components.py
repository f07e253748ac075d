"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.session import saved


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node and component (the smallest node that it reaches), for every node of an edge.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest of all.  Both are minima
    and joins, so a node with very many neighbours is no burden for one task.
    Each round is checkpointed in the folder that the session names.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.where(F.col("a") != F.col("b")).distinct()

    def state(pairs: DataFrame):
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = saved(linked(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))))
    before, after = None, state(now)
    while before != after:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = linked(both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        now = saved(linked(small))
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
