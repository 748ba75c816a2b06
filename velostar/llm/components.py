"""Connected components of a link table, by alternating large and small stars.

Each pass replaces every node's links by links to the smallest node it sees.
The table never grows, and the passes end when the links form one star around
each component's smallest node.  A node's links meet in one partition of a join,
as rows; Spark splits such a partition when it is much larger than the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in sight."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (
        both.where("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Count and order-free digest, to see whether a pass changed anything."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map nodes to the smallest node of their component.

    ``links`` has columns ``a`` and ``b``; direction and repetition do not
    matter.  Returns ``node`` and ``root`` for every node other than the roots.
    An empty table gives an empty table.
    """
    oriented = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(oriented.distinct(), "links")
    before, after = None, _state(current)
    while before != after and after[0]:
        current = stored(_small_star(_large_star(current)), "links")
        before, after = after, _state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
