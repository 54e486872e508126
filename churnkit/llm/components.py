"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (longs ``a``, ``b``).

    ``root`` is the smallest node reachable.  Large-star and small-star steps
    alternate: each re-hangs neighbours under the smallest one known, so paths
    shorten geometrically and any hub's links are spread by key, never gathered.
    Every round is written to shared storage before the next one reads it.
    """
    links = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    state = _state(links)
    while True:
        # Every larger neighbour of a node moves to the node's smallest neighbour.
        both = links.select("hi", "lo").union(links.select(F.col("lo"), F.col("hi"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = (links.select(F.col("lo").alias("node"), "hi").join(least, "node")
                 .select("hi", F.col("m").alias("lo")).distinct())
        # Every smaller neighbour, and the node itself, move to the smallest one.
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = large.join(lowest, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = stored(moved.where("hi != lo").union(lowest.select("hi", F.col("m").alias("lo"))).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        links.select(F.col("lo"), F.col("lo")).distinct())


def _state(links: DataFrame):
    """Size and order-free hash of the links: equal when a round changed nothing."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
