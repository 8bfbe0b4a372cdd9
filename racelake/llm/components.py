"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.llm.common import stored


def _pull(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest of its neighbours and itself."""
    return links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def component_roots(links: DataFrame) -> DataFrame:
    """node, root: the smallest node that each linked node can reach.

    ``links`` has two columns of numbers, ``a`` and ``b``.  Alternates two
    steps until nothing changes: every node links its larger neighbours, then
    its smaller ones, to the smallest node that it knows.  The links end as
    stars around the roots.  Their number never grows, whatever the degree of
    a node.  No links give an empty result.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_pull(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _pull(large)
        small = large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
