"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.storage import materialize


def _least_neighbour(both_ways: DataFrame) -> DataFrame:
    """For each vertex the smallest of itself and its neighbours, summed up before the shuffle."""
    return both_ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it is linked to, itself included) of every linked vertex.

    ``links`` has columns ``a`` and ``b``. Each step ties the neighbours of a
    vertex to the smallest of them, first the larger neighbours, then the
    smaller ones. The number of steps grows with the logarithm of the longest
    chain; a vertex with many links is never gathered in one place.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_least_neighbour(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = materialize(large.where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = materialize(small.select("e.a", "e.b").where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
