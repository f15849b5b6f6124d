"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from steelyard.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for the nodes of ``links`` (a, b).

    Each round links every node's neighbours to the smallest among them, first
    towards larger and then towards smaller nodes, until only stars around the
    smallest nodes remain. The number of links never grows, and rounds grow with
    the logarithm of the longest path. Every round is written to the checkpoint
    folder. Nulls and links of a node to itself are ignored.
    """
    ordered = lambda rows: rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, seen = materialize(ordered(links)), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = ordered(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("x"))
        links = materialize(ordered(smaller.select(F.col("x.b").alias("a"), F.col("x.m").alias("b"))))
