"""Connected components of a large edge list, by repeated joins that shrink it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.stored import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))


def connected_components(edges: DataFrame, most_steps: int = 60) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``edges``,
    whose two columns ``a`` and ``b`` are the linked nodes. Null ends and loops are ignored.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest one, then each node hands its smaller neighbours to the smallest. Each is one
    aggregation and one join, so a node with very many links is split by Spark's skew joins.
    Raises when ``most_steps`` do not suffice (the number needed grows with the logarithm of
    the longest chain)."""
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "edges")
    before = None
    for _ in range(most_steps):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least_neighbour(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        now = stored(small.select("e.a", F.col("e.m").alias("b")).filter("a > b").distinct(), "edges")
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = state
    raise RuntimeError(f"components did not settle in {most_steps} steps")
