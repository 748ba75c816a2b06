"""Merkle manifest of a dataset: a digest per row, a root over all, a proof for each row.

Rows are grouped into trees, and the roots of the trees form one more tree.  A proof
holds the digests beside the path from a row to the root, which is enough to verify
the row alone.

Trees are worked through by time-forward processing: a node's digest is sent forward,
through a priority queue ordered by node label, to its parent, which comes later.
Then the order is reversed and every node sends the rest of its proof to its children.
The queue is external: within a block of neighbouring nodes, those below one node
``LEVELS`` higher, it is a heap in one task's memory, and what leaves a block goes
through Spark's shuffle, which sorts and spills.  So a tree of a million million rows
takes four rounds, and no task ever holds more than a block.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import stored

#: Levels climbed in one round; a block has up to 4096 nodes.
LEVELS = 12

#: One step from a node to its parent: the digests of the siblings before and behind it, empty where it has none.
PROOF = "array<struct<before: string, behind: string>>"


def digest(*values: Column) -> Column:
    """SHA-256 over values that are told apart by their lengths; null counts as ``-``."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest leads to under a proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["behind"]), 256))


def siblings(proof: Column | str) -> Column:
    """All digests of a proof, from the leaf's level upwards."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["behind"])), "")


def climb(digests: list[str], levels: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The node ``levels`` above neighbouring nodes, and each node's steps on the way to it.

    A label is a level and a number within it, so parents come behind their children.
    """
    # Messages hold the receiving parent's label, the sending child's number and its digest.
    queue = [((1, n // 2), n, own) for n, own in enumerate(digests)]
    families = []
    while queue[0][0][0] <= levels:
        parent, children = queue[0][0], []
        while queue and queue[0][0] == parent:
            children.append(heapq.heappop(queue)[2])
        families.append((parent, children))
        level, n = parent
        heapq.heappush(queue, ((level + 1, n // 2), n, hashlib.sha256("".join(children).encode()).hexdigest()))
    # In reverse, parents come first and hand the rest of their proof on to their children.
    rest: dict[tuple[int, int], list[tuple[str, str]]] = {(levels, 0): []}
    for (level, n), children in reversed(families):
        above = rest.pop((level, n))
        for side in range(len(children)):
            step = ("".join(children[:side]), "".join(children[side + 1 :]))
            rest[level - 1, 2 * n + side] = [step, *above]
    return queue[0][2], [rest[0, n] for n in range(len(digests))]


def _climb_block(block: pa.Table, most: int) -> pa.Table:
    """Add the nodes' steps within their block and the node above them all."""
    block = block.sort_by("position")
    levels = min(most, (block.column("size")[0].as_py() - 1).bit_length())
    top, proofs = climb(block.column("digest").to_pylist(), levels)
    steps = pa.StructArray.from_arrays(
        [pa.array([step[side] for proof in proofs for step in proof], pa.string()) for side in (0, 1)], ["before", "behind"]
    )
    ends = pa.array([levels * n for n in range(len(proofs) + 1)], pa.int32())
    return block.append_column("proof", pa.ListArray.from_arrays(ends, steps)).append_column("top", pa.array([top] * len(proofs), pa.string()))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each row's ``position`` in its tree, by ``place`` then digest, and the tree's ``size``.

    Rows are sorted across the cluster and counted per sorted part, so no task holds a tree.
    """
    order = ("tree", "place", "digest")
    sorted_rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    # Both numbers are read after sorting and stored with the rows, which fixes them.
    rows = stored(sorted_rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("number")), "leaves")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("number").alias("first"))
        .select(
            F.col("tree").alias("own_tree"), F.col("part").alias("own_part"),
            (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
        )
    )
    same = F.col("tree").eqNullSafe(F.col("own_tree")) & (F.col("part") == F.col("own_part"))
    return rows.join(parts, same).select("tree", "digest", "row", "size", (F.col("number") + F.col("shift")).alias("position"))


def _grow(leaves: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """From rows (tree, place, digest, row): those with ``proof`` and ``root``, and the ``root`` of each tree."""
    rounds, nodes, block_size = [], _numbered(leaves), 1 << levels
    while True:
        blocks = nodes.withColumn("block", F.floor(F.col("position") / block_size))
        schema = StructType([*blocks.schema, *StructType.fromDDL(f"proof {PROOF}, top string")])
        climbed = stored(blocks.groupBy("tree", "block").applyInArrow(lambda block: _climb_block(block, levels), schema), "blocks")
        rounds.append(climbed)
        first = climbed.where(F.col("position") % block_size == 0)
        if climbed.where(F.col("size") > block_size).isEmpty():
            break
        nodes = first.select(
            "tree", F.col("top").alias("digest"), F.ceil(F.col("size") / block_size).alias("size"), F.col("block").alias("position")
        )
    finished = rounds.pop().withColumnRenamed("top", "root")
    for climbed in reversed(rounds):
        above = finished.select(F.col("tree").alias("own_tree"), F.col("position").alias("own_block"), F.col("proof").alias("rest"), "root")
        same = F.col("tree").eqNullSafe(F.col("own_tree")) & (F.col("block") == F.col("own_block"))
        finished = climbed.join(above, same).withColumn("proof", F.concat("proof", "rest"))
    return finished.select("tree", "row", "digest", "proof", "root"), first.select("tree", F.col("top").alias("root"))


def build_manifest(
    docs: DataFrame, digest_columns: list[str], tree_column: str, order_column: str, keep: list[str] | None = None, levels: int = LEVELS
) -> DataFrame:
    """Digest every row, and build the trees over the digests.

    Rows with the same ``tree_column``, null included, form a tree, in which they ascend
    by ``order_column`` (null first); ties are ordered by digest.  On each level, every two
    neighbours are joined into the digest of their digests, and a last one without a
    neighbour is digested alone, until one is left: the tree's root, or a lone row's own
    digest.  The roots, ordered by ``tree_column``, are joined likewise.

    Returns the columns of ``docs`` (or those in ``keep``), then ``leaf`` (the digest of
    ``digest_columns``), ``subroot`` (the root of the row's tree), ``root`` and ``proof``
    (the steps from leaf to root, see ``fold``).  Existing columns of these names are
    replaced.  An empty table has an empty manifest.  ``levels`` sizes the blocks, and
    changes nothing in the result.
    """
    added = ("leaf", "subroot", "root", "proof")
    kept = F.struct(*[c for c in keep or docs.columns if c not in added])
    leaves = docs.select(
        F.col(tree_column).alias("tree"), F.col(order_column).alias("place"),
        digest(*map(F.col, digest_columns)).alias("digest"), kept.alias("row"),
    )
    trees, roots = _grow(stored(leaves, "digests"), levels)
    name = F.struct(F.col("tree").alias("name")).alias("row")
    roots = roots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("root").alias("digest"), name)
    joined, _ = _grow(roots, levels)
    above = joined.select(F.col("row.name").alias("own_tree"), F.col("root").alias("whole"), F.col("proof").alias("rest"))
    return trees.join(above, F.col("tree").eqNullSafe(F.col("own_tree"))).select(
        "row.*", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("whole").alias("root"),
        F.concat("proof", "rest").alias("proof"),
    )
