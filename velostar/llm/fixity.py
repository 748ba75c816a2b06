"""Fixity audit of archive replicas by Merkle trees over byte ranges.

Every record of an archive is hashed.  Records that start in the same range of
``RANGE_BYTES`` share a node, whose hash covers their offsets and hashes in order;
``FANOUT`` neighbouring ranges share the next node, and so on up to ``LEVELS``.
Ranges are fixed in the file, so a lost record changes only the nodes above it.

Two replicas are compared from the top.  Only below nodes that differ are the
next ones looked at, until the damaged records themselves are found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

#: Bytes of an archive under one node of the lowest range level.
RANGE_BYTES = 1 << 16
#: Neighbouring nodes under one node of the next level.
FANOUT = 16
#: Range levels; the top ones span 4 GiB of an archive.
LEVELS = 5


def hash_tree(records: DataFrame) -> DataFrame:
    """All nodes of the archives' trees: ``archive``, ``level``, ``node``, ``digest``.

    ``records`` has ``archive``, ``offset`` and ``content``.  Level 0 holds the
    records, with their offset as node.  A null content hashes like an empty one;
    rows without an archive or offset can't be placed and are left out.  Records
    repeated at one offset are hashed together.
    """
    level = stored(
        records.where("archive is not null and offset is not null")
        .select("archive", F.col("offset").cast("bigint").alias("node"), F.sha2(F.coalesce(F.col("content").cast("binary"), F.lit(b"")), 256).alias("own"))
        .groupBy("archive", "node").agg(F.concat_ws(",", F.sort_array(F.collect_list("own"))).alias("digest")),
        "records",
    )
    tree = level.withColumn("level", F.lit(0))
    for n in range(1, LEVELS + 1):
        children = F.sort_array(F.collect_list(F.struct("node", "digest")))
        width = RANGE_BYTES if n == 1 else FANOUT
        level = level.groupBy("archive", F.floor(F.col("node") / width).alias("parent")).agg(
            F.sha2(F.to_json(children), 256).alias("digest")
        ).withColumnRenamed("parent", "node")
        tree = tree.unionByName(level.withColumn("level", F.lit(n)))
    return stored(tree.select("archive", "level", "node", "digest"), "tree")


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two trees of :func:`hash_tree` differ.

    Returns ``archive``, ``offset``, ``finding`` (``changed``, ``missing`` from the replica
    or ``added`` to it) and both digests.  Equal trees give an empty table.
    """
    suspects = None
    for n in range(LEVELS, -1, -1):
        sides = []
        for tree, name in ((original, "original"), (replica, "replica")):
            nodes = tree.where(F.col("level") == n).select("archive", "node", F.col("digest").alias(name))
            if suspects is not None:
                parent = F.floor(F.col("node") / (RANGE_BYTES if n == 0 else FANOUT))
                nodes = nodes.withColumn("parent", parent).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
            sides.append(nodes)
        joined = sides[0].join(sides[1], ["archive", "node"], "full")
        # Written, so that the next level starts from these few nodes instead of finding them again.
        different = stored(joined.where(~F.col("original").eqNullSafe(F.col("replica"))), "different")
        suspects = different.select("archive", F.col("node").alias("parent"))
    finding = F.when(F.col("replica").isNull(), "missing").when(F.col("original").isNull(), "added").otherwise("changed")
    return different.select("archive", F.col("node").alias("offset"), finding.alias("finding"), "original", "replica")


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Hash two copies of the same archives and locate the records that differ."""
    return damaged_records(hash_tree(original), hash_tree(replica))
