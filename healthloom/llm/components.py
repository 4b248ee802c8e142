"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from healthloom.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) from edges ``a``, ``b`` of long nodes.

    Each pass turns the larger, then the smaller neighbours of every node to the
    smallest node in its sight, until the edges are stars around the smallest
    nodes; the number of passes grows with the logarithm of the longest chain.
    Nodes are only ever grouped for a minimum, never gathered.  Nodes without
    an edge to another are left out.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least"))

    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.filter("b > a").join(least(both).withColumn("least", F.least("a", "least")), "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).union(edges.groupBy("a").agg(F.min("b").alias("b"))).distinct())
        small = (large.join(least(large), "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.*").filter("a <> b").distinct())
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
