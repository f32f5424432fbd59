"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmatch.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Labels each node with the smallest node it can reach.

    edges: columns a and b, both of one orderable type. Nulls and loops are ignored.
    Returns node and root, one row for each node that has an edge and is not itself a root.

    Alternates two steps until nothing changes: each node passes its smallest neighbour to its larger neighbours,
    then to its smaller ones. The number of steps grows with the logarithm of the longest path, and the edge table
    never grows.
    """
    now = materialize(_down(edges.where("a <> b")).distinct())
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = F.least("a", F.min("b").over(Window.partitionBy("a")))
        large = both.select("a", "b", smallest.alias("m")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.withColumn("m", F.min("b").over(Window.partitionBy("a")))
        small = low.select("a", F.col("m").alias("b")).union(low.where("b <> m").select("b", "m"))
        now = materialize(small.distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _down(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
