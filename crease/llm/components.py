"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any number of links.

    ``a`` and ``b`` hold the two nodes of each link; nodes without a link to
    another do not appear. Works by alternating star contraction: every node
    first points its larger neighbours, then its smaller ones, to the smallest
    node it knows, until only stars are left. Long chains take a number of
    steps that grows with the logarithm of their length. Only minima are
    gathered per node, so a node may have any number of links.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high != low").distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        before = state
        smallest = edges.union(edges.select("low", "high")).toDF("at", "near").groupBy("at").agg(F.min("near").alias("near"))
        smallest = smallest.select("at", F.least("at", "near").alias("root"))
        larger = edges.join(smallest, edges["low"] == smallest["at"]).select("high", F.col("root").alias("low")).distinct()
        lowest = larger.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("root"))
        joined = larger.join(lowest, larger["high"] == lowest["at"])
        smaller = joined.select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
        edges = stored(smaller.filter("high != low").distinct(), "links")
