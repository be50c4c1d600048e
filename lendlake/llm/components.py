"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that its edges (a, b) reach, for every node of an edge.

    Each round hangs every node's neighbours on its smallest one, first the larger neighbours, then
    the smaller; a star whose centre is its smallest node stays as it is.  The number of rounds
    grows with the logarithm of the longest path, and no node's edges ever meet in one list."""
    star = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    star, before = checkpointed(star), None
    while True:
        both = star.union(star.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        star = checkpointed(small.distinct())
        now = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return star.select(F.col("a").alias("node"), F.col("b").alias("root")).union(star.select("b", "b").distinct())
