"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import landed


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger neighbours, or else the node and its smaller ones, to the smallest
    node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b") if larger else edges
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    near = both.join(least, "a")
    if larger:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    found = near.select("b", "root").union(near.select("a", "root")).toDF("a", "b")
    return found.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``a`` and ``root``, the smallest node of a's component, for all nodes but the roots.

    ``edges`` holds pairs ``a`` > ``b``.  Alternates between the two star steps until nothing changes,
    which takes about log2 of the longest path; each round is stored.
    """
    now, before = landed(edges.select("a", "b").distinct(), "components"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.withColumnRenamed("b", "root")
        before = state
        now = landed(_star(_star(now, larger=True), larger=False), "components")
