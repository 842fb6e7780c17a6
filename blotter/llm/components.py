"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import written


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, near) with ``least``: the smallest of a node and all near it."""
    least = pairs.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    return pairs.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of all linked nodes.

    ``links`` has ``node`` and ``near``.  Each round hangs the larger and then
    the smaller neighbours of every node on the smallest one, until every node
    hangs on the smallest of its component.
    """
    stars = written(links.where("node <> near").select(
        F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).distinct(), "links")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select("node", F.col("near").alias("component"))
        state = now
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _to_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        small = _to_smallest(large)
        hung = small.select("near", "least").union(small.select("node", "least")).toDF("node", "near")
        stars = written(hung.where("node <> near").distinct(), "links")
