"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.stored import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """``a``, ``b`` and the smallest node that ``a`` or its neighbours ``b`` have."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    return links.join(smallest, F.col("a") == F.col("node")).select("a", "b", F.least("a", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Each round links the larger neighbours of a node to its smallest, and then
    the node and its smaller neighbours too, until only stars are left. The rounds
    grow with the logarithm of the number of nodes. A round's links are written to
    the shared folder, so losing an executor costs one round at most.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large)
        links = stored(small.select("a", "low").union(small.select("b", "low")).toDF("a", "b").filter("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
