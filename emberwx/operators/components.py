"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwx.plans.layout import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of links.

    ``links`` has columns ``a`` and ``b`` (long). Each round ties every node's neighbours to the
    smallest of them, first the larger neighbours, then the smaller ones, until the links form
    stars around the components' smallest nodes. The number of rounds grows with the logarithm
    of the graph's size. NULL ends are left out; a table without links gives no rows.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    def tied(pairs: DataFrame, to: DataFrame) -> DataFrame:
        return pairs.join(to, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))

    def downward(pairs: DataFrame) -> DataFrame:
        """Each link once, from the larger node to the smaller one."""
        ends = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return stored(ends.distinct(), "links")

    def digest(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    edges = downward(links)
    before = digest(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).withColumn("low", F.least("a", "low"))
        large = tied(both.where("b > a"), low).distinct()
        down = smallest(large)
        edges = downward(tied(large, down).unionAll(down.select("a", F.col("low").alias("b"))))
        after = digest(edges)
        if after == before:
            break
        before = after
    stars = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    return stars.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
