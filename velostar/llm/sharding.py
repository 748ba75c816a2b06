"""Placement of documents on shards by a weighted hash tree.

The fleet is a tree of regions, racks and shards.  A document descends it: at
each level every child makes a draw from a hash of the document's key and the
child's name, divided by the child's weight, and the smallest draw wins.  A
child's draw depends on nothing but itself, so when a weight changes, documents
move only into or out of the subtrees on the way to that change.  A fleet that
grows by a region of its own takes documents into that region and moves no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: Region name to rack name to shard number to weight.
Fleet = dict[str, dict[str, dict[int, float]]]

#: Cells in which the rows of a shard are numbered independently.
CELLS = 1024


def regular_fleet(regions: int, racks: int, shards: int) -> Fleet:
    """A fleet of equal shards, numbered from 0."""
    numbers = iter(range(regions * racks * shards))
    return {
        f"region{r}": {f"rack{k}": {next(numbers): 1.0 for _ in range(shards)} for k in range(racks)}
        for r in range(regions)
    }


def with_new_region(fleet: Fleet, shard: int, weight: float = 1.0) -> Fleet:
    """The fleet with one more shard, in a region of its own."""
    return fleet | {f"region{len(fleet)}": {"rack0": {shard: weight}}}


def _weight(node: float | dict) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _children(nodes: dict[str, dict]) -> Column:
    """A map from each node's path to its children with a weight: name and weight."""
    entries = []
    for path, children in nodes.items():
        weighted = [F.struct(F.lit(n).alias("name"), F.lit(float(_weight(c))).alias("weight")) for n, c in children.items() if _weight(c) > 0]
        if weighted:
            entries += [F.lit(path), F.array(*weighted)]
    return F.create_map(*entries)


def _winner(key: Column, path: Column, children: Column) -> Column:
    """The child of ``path`` with the smallest weighted draw."""
    def draw(child: Column) -> Column:
        # A number strictly between 0 and 1 from the hash's top 52 bits.
        bits = F.shiftrightunsigned(F.xxhash64(key, path, child["name"].cast("string")), 12)
        return F.struct((-F.log((bits + 0.5) / float(1 << 52)) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(F.element_at(children, path), draw))["name"]


def place(docs: DataFrame, fleet: Fleet, key_column: str = "doc_id") -> DataFrame:
    """Add the columns ``region``, ``rack`` and ``shard`` to every row.

    The key and the fleet alone decide; rows with equal keys, null included, go
    together.  Children without weight take no rows.  Existing columns of these
    names are replaced.
    """
    key = F.col(key_column)
    racks = {f"{region}/{rack}": shards for region, racks in fleet.items() for rack, shards in racks.items()}
    return (
        docs.withColumn("region", _winner(key, F.lit("fleet"), _children({"fleet": fleet})))
        .withColumn("rack", _winner(key, F.col("region"), _children(fleet)))
        .withColumn("shard", _winner(key, F.concat_ws("/", "region", "rack"), _children(racks)))
    )


def numbered(rows: DataFrame, group: str, cells: int = CELLS) -> DataFrame:
    """Number the rows of each group from 0 without a gap, in a column ``slot``.

    A group's rows are spread over ``cells`` by hash and numbered within each,
    after the rows of the cells before; equal rows are counted first and travel
    as one.  So no task sorts a whole group, however large it is.
    """
    row, own = F.struct(*rows.columns).alias("row"), F.col("row")[group]
    counted = stored(
        rows.select(row).groupBy("row").agg(F.count("*").alias("copies"))
        .withColumn("cell", F.pmod(F.xxhash64("row"), F.lit(cells))),
        "counted",
    )
    before = Window.partitionBy("own_group").orderBy("own_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counted.groupBy(own.alias("own_group"), F.col("cell").alias("own_cell")).agg(F.sum("copies").alias("size"))
        .select("own_group", "own_cell", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy(own, "cell").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("offset") + F.coalesce(F.sum("copies").over(within), F.lit(0))
    same = own.eqNullSafe(F.col("own_group")) & (F.col("cell") == F.col("own_cell"))
    return (
        counted.join(offsets, same).withColumn("first", first)
        .select("row.*", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("copies") - 1)).alias("slot"))
    )
