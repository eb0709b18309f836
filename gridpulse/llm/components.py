"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.session import written


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them, instead of to the node.

    With ``both_ways`` only the greater neighbours move (large star), else the node itself
    and its lesser neighbours (small star).
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high")
    if both_ways:
        moved = moved.where("low > high").select(F.col("low").alias("high"), F.least("least", F.col("high")).alias("low"))
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(least.select("high", F.col("least").alias("low")))
    return moved.where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every node that has a link; the component is its least node.

    ``links`` has the columns ``a`` and ``b``. Nulls and links of a node to itself are
    ignored. Rounds grow with the logarithm of the longest chain, and each is written to
    shared storage.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = written(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before, links = state, written(_star(_star(links, both_ways=True), both_ways=False), "links")
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    )
