"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlab.session import materialize, remove_materialized


def _point_to_smallest(links: DataFrame, group: str, member: str) -> DataFrame:
    """Per group, link every member and the group itself to the smallest of them."""
    smallest = links.groupBy(group).agg(F.min(member).alias("_least")).withColumn("_least", F.least("_least", F.col(group)))
    return links.join(smallest, group)


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node that has a link to another; the component is its smallest node.

    Alternating star contraction: in turn, all larger neighbours of a node and then all smaller ones are
    linked to the smallest node among them. The links left at the end point straight to the component. The
    number of rounds grows with the logarithm of the longest chain, and no node's links meet in one task.
    """
    now = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
    now = materialize(now.filter("node > component").distinct(), "links")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("component").alias("node"), F.col("node").alias("component")))
        large = _point_to_smallest(both, "node", "component").filter("component > node")
        large = large.select(F.col("component").alias("node"), F.col("_least").alias("component")).distinct()
        small = _point_to_smallest(large, "node", "component")
        small = small.select(F.explode(F.array("node", "component")).alias("node"), F.col("_least").alias("component"))
        following = materialize(small.filter("node > component").distinct(), "links")
        remove_materialized(now)
        now = following
        reached = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if reached == state:
            return now
        state = reached
