"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, the component's smallest node.

    Each pass points every node at its smallest neighbour, merges nodes that point at the
    same one and keeps only the links between different groups. The links shrink by
    at least half the nodes in every pass, so few passes suffice, and no group is ever
    gathered in one place. Nodes are integers; a link from a node to itself only names it.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.distinct(), "links")
    groups = edges.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    while True:
        lowest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        lowest = stored(_roots(lowest), "lowest")
        groups = (groups.join(lowest, F.col("component") == F.col("a"), "left")
                  .select("node", F.coalesce("low", "component").alias("component")))
        left = lowest.select("a", F.col("low").alias("from_group"))
        right = lowest.select(F.col("a").alias("b"), F.col("low").alias("to_group"))
        edges = stored(edges.join(left, "a").join(right, "b").where("from_group != to_group")
                       .select(F.col("from_group").alias("a"), F.col("to_group").alias("b")).distinct(), "links")
        if edges.isEmpty():
            return stored(groups, "components")


def _roots(pointers: DataFrame) -> DataFrame:
    """Follow ``low`` twice, so chains of pointers fold up faster."""
    step = pointers.select(F.col("a").alias("via"), F.col("low").alias("next"))
    for _ in range(2):
        pointers = (pointers.join(step, F.col("low") == F.col("via"), "left")
                    .select("a", F.coalesce("next", "low").alias("low")))
    return pointers
