"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from courtline.sources.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), root being the smallest node it reaches.

    Each round points every node's larger neighbours, then its smaller ones, at its smallest
    neighbour. The number of rounds grows with the logarithm of the longest path. Each
    round's edges are stored, so a lost executor repeats one round at most; only counts
    reach the driver.
    """
    def both(e: DataFrame) -> DataFrame:
        return e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    spark = edges.sparkSession
    edges = store(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        lowest = both(edges).groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both(edges).where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(lowest, "a")
        edges = store(spark, joined.select("a", F.col("low").alias("b")).union(
            joined.select(F.col("b").alias("a"), F.col("low").alias("b"))).where("a <> b").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
