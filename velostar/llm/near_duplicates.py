"""Near-duplicate documents by one-permutation MinHash with banded buckets.

Every distinct shingle of a text is hashed once.  The hash's top bits choose one
of ``BINS`` bins, and a bin keeps its smallest value.  An empty bin borrows the
value of another bin, chosen by a hash of the empty bin's own number, so that
two texts agree in it with probability equal to their similarity (optimal
densification).  ``BAND_ROWS`` consecutive bins make a band; texts that agree in
a whole band share a bucket.  At a similarity of 0.8 two texts miss each other
in all 32 bands about once in 20 million times.

Texts with equal shingle sets are merged first, so exact copies cost nothing
further.  Small buckets are compared in full.  In larger ones only stars are:
each member with a few hubs, the members that meet the most others.  These
resemble what a group of copies was made from, so one hub links most of its
group.  Where a bucket still spans several groups after a few rounds of new hubs,
its strays, the members outside its largest group, are compared with all of its
members, in blocks.  So no link between texts that share a bucket is lost.  Every
candidate is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.operators.joins import bounded_broadcast

from .components import connected_components
from .tables import stored
from .words import SPACES, hashed_words, mix, slices

BINS = 128
BAND_ROWS = 4
#: Hubs that each bucket offers in a round, and the most rounds.
HUBS, ROUNDS = 2, 3
#: Buckets up to this size are compared in full in the first round.
SMALL_BUCKET = 6
#: Sets, and shingles over all of them, that a block of a large bucket holds on average.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 19
#: Different shingles that are counted together when two blocks are compared.
_SHINGLES_TOGETHER = 4096

_BIN_SHIFT = np.uint64(64 - (BINS - 1).bit_length())
_FAILS = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order.

    A shingle is ``words`` consecutive words; fewer words make one shingle of
    them all, and a text without words has none.
    """
    for block in hashed_words(texts, SPACES):
        hashes, bounds = block.hashes, block.rows
        runs = hashes
        for k in range(1, words):
            runs = mix(runs[:-1] * np.uint64(3) + hashes[k:]) if len(runs) > 1 else runs[:0]
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= words:
                yield np.unique(runs[start : end - words + 1])
            elif end > start:
                whole = hashes[start : start + 1]
                for k in range(start + 1, end):
                    whole = mix(whole * np.uint64(3) + hashes[k : k + 1])
                yield whole + np.uint64(end - start)
            else:
                yield hashes[:0]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` bin values per non-empty shingle set."""
    values = np.full((len(sets), BINS), _FAILS)
    filled = np.zeros(values.shape, dtype=bool)
    for row, shingles in enumerate(sets):
        bins = (shingles >> _BIN_SHIFT).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        values[row, bins[first]] = shingles[first]
        filled[row, bins[first]] = True
    rows, empty = np.nonzero(~filled)
    attempt = 1
    while len(rows):
        donor = (mix(empty.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(attempt)) >> _BIN_SHIFT).astype(np.int64)
        found = filled[rows, donor]
        values[rows[found], empty[found]] = values[rows[found], donor[found]]
        rows, empty, attempt = rows[~found], empty[~found], attempt + 1
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One bucket key per band; keys of different bands never mean the same bucket."""
    bands = values.reshape(len(values), BINS // BAND_ROWS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(5) + bands[:, :, row])
    return keys


def _set_digest(shingles: np.ndarray) -> bytes:
    """16 bytes that name a shingle set."""
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)]).astype(">u8").tobytes()


def _long_lists(rows: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(rows).view(np.int64) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), flat)


def _sketcher(words: int) -> Callable:
    """Batches of (id, text) to id, set size, set digest and bucket keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column(1), words))
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(signatures(full)))
            yield pa.record_batch({
                "id": batch.column(0),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([_set_digest(s) if len(s) else None for s in sets], pa.binary()),
                "keys": _long_lists([next(keys) if len(s) else s for s in sets]),
            })

    return sketch


def _set_reader(words: int) -> Callable:
    """Batches of (id, text) to set digest and full shingle set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s for s in shingle_sets(batch.column(1), words) if len(s)]
            yield pa.record_batch({
                "node": pa.array([_set_digest(s) for s in sets], pa.binary()),
                "shingles": _long_lists(sets),
            })

    return read


def _buckets(sets: DataFrame) -> DataFrame:
    """Members of every bucket that holds several sets, with their rank as hubs.

    ``rank`` counts the sets that a member meets over all its buckets.
    """
    members = sets.select("node", "id", "n_shingles", F.explode("keys").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "key"), "buckets")
    ranks = shared.groupBy("node").agg(F.sum("size").alias("rank"))
    return stored(shared.join(ranks, "node"), "buckets")


def _star_pairs(buckets: DataFrame, round_: int, similarity: float) -> DataFrame:
    """Each bucket member beside the bucket's hubs of this round.

    Members are dealt into ``HUBS`` parts anew each round; the best-ranked of
    each part is a hub.  In a small bucket every member is one.  Pairs in one
    group already, or too unequal in size to be similar, are left out.
    """
    number = F.xxhash64("node", F.lit(round_))
    part = F.when(F.col("size") <= SMALL_BUCKET, number).otherwise(F.pmod(number, F.lit(HUBS)))
    hubs = (
        buckets.groupBy("key", part.alias("part"))
        .agg(F.max(F.struct("rank", "node", "id", "n_shingles", "root")).alias("hub"))
        .select("key", "hub")
    )
    smaller, larger = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
    pairs = buckets.join(hubs, "key").where(
        (F.col("root") != F.col("hub.root")) & (smaller >= F.lit(similarity) * larger)
    )
    me, hub = F.struct("node", "id", "n_shingles"), F.struct("hub.node", "hub.id", "hub.n_shingles")
    return pairs.select(F.least(me, hub).alias("a"), F.greatest(me, hub).alias("b")).distinct()


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Full shingle sets, one row per ``node``, of the texts with the given ids; only these are read."""
    wanted = bounded_broadcast(stored(ids.distinct().toDF("wanted"), "wanted"))
    return stored(
        docs.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
        .mapInArrow(_set_reader(words), "node binary, shingles array<bigint>")
        .dropDuplicates(["node"]),
        "sets",
    )


def _confirmed(docs: DataFrame, pairs: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity, as node links."""
    sets = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("end")).select("end.id"), words)
    left = sets.select(F.col("node").alias("left"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("node").alias("right"), F.col("shingles").alias("right_set"))
    common = F.size(F.array_intersect("left_set", "right_set"))
    union = F.col("a.n_shingles") + F.col("b.n_shingles") - common
    percent = round(100 * similarity)
    return (
        pairs.join(left, F.col("a.node") == F.col("left")).join(right, F.col("b.node") == F.col("right"))
        .where(100 * common >= percent * union)
        .select(F.col("left").alias("a"), F.col("right").alias("b"))
    )


def _facing_blocks(grouped: DataFrame) -> DataFrame:
    """Strays of large buckets beside all members of their buckets, in blocks.

    A bucket's strays are its members outside the group that most of them belong
    to.  Each row names its bucket and a pair of blocks, ``strays`` and ``members``,
    and whether it stands on the strays' side.
    """
    def blocks(sets: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(sets / BLOCK_SETS, shingles / BLOCK_SHINGLES)).cast("int")

    groups = grouped.where(F.col("size") > SMALL_BUCKET).groupBy("key", "root").agg(
        F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles")
    )
    spanning = groups.groupBy("key").agg(
        F.count("*").alias("groups"), F.sum("sets").alias("all_sets"), F.sum("shingles").alias("all_shingles"),
        F.max(F.struct("sets", "shingles", "root")).alias("main"),
    ).where("groups > 1").select(
        "key", F.col("main.root").alias("main_root"), blocks(F.col("all_sets"), F.col("all_shingles")).alias("member_blocks"),
        blocks(F.col("all_sets") - F.col("main.sets"), F.col("all_shingles") - F.col("main.shingles")).alias("stray_blocks"),
    )
    rows = stored(grouped.join(spanning, "key"), "spanning")

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    columns = ["key", "node", "id", "root"]
    members = rows.select(*columns, every("stray_blocks").alias("strays"), own("member_blocks").alias("members"), F.lit(False).alias("stray"))
    strays = rows.where("root != main_root").select(
        *columns, own("stray_blocks").alias("strays"), every("member_blocks").alias("members"), F.lit(True).alias("stray")
    )
    return members.union(strays)


def _block_comparer(similarity: float) -> Callable:
    """Two facing blocks of one bucket to the links between different groups."""
    percent = round(100 * similarity)

    def compare(block: pa.Table) -> pa.Table:
        nodes, lists = block.column("node").combine_chunks(), block.column("shingles").combine_chunks()
        roots = block.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
        stray = block.column("stray").to_numpy()
        sizes = lists.value_lengths().to_numpy()
        owners = np.repeat(np.arange(len(sizes)), sizes)
        _, codes, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Shingles of a single set are in no intersection.
        shared = uses > 1
        owners, codes = owners[shared[codes]], (np.cumsum(shared) - 1)[codes[shared[codes]]]
        order = np.argsort(codes, kind="stable")
        owners, codes = owners[order], codes[order]
        common = np.zeros((int(stray.sum()), int((~stray).sum())), np.float32)
        for first in range(0, int(shared.sum()), _SHINGLES_TOGETHER):
            start, end = np.searchsorted(codes, [first, first + _SHINGLES_TOGETHER])
            has = np.zeros((len(sizes), _SHINGLES_TOGETHER), np.float32)
            has[owners[start:end], codes[start:end] - first] = 1
            common += has[stray] @ has[~stray].T
        union = sizes[stray][:, None] + sizes[~stray][None, :] - common
        a, b = np.nonzero((100 * common >= percent * union) & (roots[stray][:, None] != roots[~stray][None, :]))
        # One link from a stray to each other group is enough.
        _, one = np.unique(np.stack([a, roots[~stray][b]]), axis=1, return_index=True)
        left, right = np.flatnonzero(stray)[a[one]], np.flatnonzero(~stray)[b[one]]
        return pa.table({"a": nodes.take(pa.array(left)), "b": nodes.take(pa.array(right))})

    return compare


def _stray_links(docs: DataFrame, grouped: DataFrame, words: int, similarity: float) -> DataFrame:
    """All links that are left between different groups within large buckets."""
    facing = stored(_facing_blocks(grouped), "facing")
    sets = _full_sets(docs, facing.select("id"), words)
    return (
        facing.drop("id").join(sets, "node").groupBy("key", "strays", "members")
        .applyInArrow(_block_comparer(similarity), "a binary, b binary")
    )


def duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Group documents that are linked by near-duplicate texts.

    Words are runs of anything but ASCII white space, with A-Z taken as a-z.
    Two documents are linked when their sets of distinct shingles overlap by at
    least ``similarity`` (a whole number of percent) of their union; groups are
    the connected components.

    Returns one row per input row: ``id``, ``n_shingles``, ``set_id`` (equal for
    equal shingle sets), ``component_id`` (the group's smallest id) and ``kept``
    (whether the row's id is that one).  Texts that are null, empty or blank
    have no shingles and stand alone.  Rows with a null id join groups but name
    none; a group without any id has a null ``component_id`` and keeps its rows.
    Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = stored(
        texts.mapInArrow(
            _sketcher(shingle_words), f"id {id_type}, n_shingles bigint, node binary, keys array<bigint>"
        ),
        "sketches",
    )
    sets = (
        sketches.where("n_shingles > 0").groupBy("node")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    )
    buckets = _buckets(sets)
    links, roots, compared, grouped = None, None, None, buckets.withColumn("root", F.col("node"))
    round_, quiet, exact = 0, False, False
    while not exact:
        exact = quiet or round_ == ROUNDS
        if not exact:
            pairs = _star_pairs(grouped, round_, similarity)
            pairs = stored(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
            compared = pairs if compared is None else compared.union(pairs)
            found = _confirmed(texts, pairs, shingle_words, similarity)
        else:
            found = _stray_links(texts, grouped, shingle_words, similarity)
        found = stored(found, "found")
        round_, quiet = round_ + 1, found.isEmpty()
        if not quiet:
            links = found if links is None else links.union(found)
            roots = connected_components(links)
            grouped = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = sketches.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    if roots is None:
        named = members.where("copies > 1").select("node", F.col("first_id").alias("group_id"))
    else:
        rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        groups = rooted.groupBy("root").agg(F.min("first_id").alias("group_id"), F.sum("copies").alias("size"))
        named = rooted.join(groups.where("size > 1"), "root").select("node", "group_id")
    component = F.when(F.col("group_id").isNull(), F.col("id")).otherwise(F.col("group_id"))
    return sketches.join(named, "node", "left").select(
        "id", "n_shingles", F.col("node").alias("set_id"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """Keep one document of each group, the one with the smallest id.

    Takes the options of :func:`duplicate_groups` and returns the columns of
    ``docs``.  Exactly repeated rows are dropped too.  Rows that share an id are
    judged together: they stay if one of them does.
    """
    groups = duplicate_groups(docs, id_column=id_column, **options)
    marks = groups.groupBy(F.col("id").alias("marked_id")).agg(
        F.bool_or("kept").alias("stays"), (F.count("*") > 1).alias("repeated")
    ).where(~F.col("stays") | F.col("repeated"))
    marked = bounded_broadcast(stored(marks, "marks"))
    staying = marked.where("stays")
    repeated = docs.join(staying, docs[id_column].eqNullSafe(staying["marked_id"]), "left_semi").dropDuplicates()
    return docs.join(marked, docs[id_column].eqNullSafe(marked["marked_id"]), "left_anti").unionByName(repeated)
