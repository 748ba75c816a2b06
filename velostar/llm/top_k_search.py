"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

The candidates of a block are listed once per dimension, sorted by component.
Queries read all lists in step, from both ends (negative query components favour
small values), and score every vector they meet in full.  No vector that is
still unseen can score more than the sum of the best components left in each
list; once that sum is below a query's k-th best score, the query is done.
Queries read together, so a step's scores are one matrix product.

Blocks have a fixed size, and each pair of query block and candidate block is a
group of its own; the best of all blocks are then ranked per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: Vectors to a block, and queries to a block.
BLOCK, QUERY_BLOCK = 8192, 2048
#: Queries that read the lists together.
_TOGETHER = 256
#: Entries read from each end of every list in the first step; each step goes twice as far.
_FIRST_DEPTH = 32


def best_of_block(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Read the sorted lists of ``vectors`` until no query can improve its best ``k``.

    Returns each query's score with every vector, minus infinity for those never
    met, and each query's k-th best score.
    """
    n = len(vectors)
    lists = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, lists, axis=0)
    scores = np.full((len(queries), n), -np.inf)
    kth = np.full(len(queries), -np.inf)
    met = np.zeros(n, bool)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    active, depth = np.arange(len(queries)), _FIRST_DEPTH
    while len(active):
        depth = min(depth, n)
        new = np.zeros(n, bool)
        new[lists[:depth]] = new[lists[n - depth :]] = True
        new &= ~met
        met |= new
        scores[np.ix_(active, np.flatnonzero(new))] = queries[active] @ vectors[new].T
        if n > k:
            kth[active] = np.partition(scores[active], n - k, axis=1)[:, n - k]
        if met.all():
            break
        bound = up[active] @ values[n - depth] + down[active] @ values[depth - 1]
        active = active[bound >= kth[active]]
        depth *= 2
    return scores, kth


def _searcher(k: int) -> Callable:
    """One group of queries and candidates to each query's best ``k`` among these."""

    def search(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        is_query = group.column("is_query").to_numpy()
        lists = group.column("vector").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        vectors = np.zeros((len(ids), max(1, sizes.max(initial=0))), np.int64)
        vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        order = np.argsort(ids, kind="stable")
        order = order[~is_query[order]]
        candidates, candidate_ids = vectors[order].astype(float), ids[order]
        found: list[tuple] = []
        asked = np.flatnonzero(is_query)
        for first in range(0, len(asked) if len(order) else 0, _TOGETHER):
            some = asked[first : first + _TOGETHER]
            # One more than wanted, as a query may meet itself.
            own = int(np.unique(candidate_ids, return_counts=True)[1].max())
            scores, kth = best_of_block(vectors[some].astype(float), candidates, k + own)
            for query, row, least in zip(ids[some], scores, kth):
                near = np.flatnonzero((row >= least) & (row > -np.inf))
                near = near[candidate_ids[near] != query]
                near = near[np.argsort(-row[near], kind="stable")[:k]]
                found.append((np.full(len(near), query), candidate_ids[near], row[near]))
        queries, matches, values = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0)] * 3
        return pa.table({
            "query_id": pa.array(queries.astype(np.int64)), "id": pa.array(matches.astype(np.int64)),
            "score": pa.array(values.astype(np.int64)),
        })

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row.

    ``vectors`` has a whole-number id and an array of whole numbers, whose inner
    products stay below 2**53; a shorter array counts as continued by zeros, and an
    empty one scores 0 with all.  The rows where ``is_query``
    holds are the queries; every row whose id isn't the query's is a candidate.
    Rows with a null id, vector or component take no part.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; of equal scores the
    smaller id comes first.  Repeated query rows are answered once, and different
    vectors under one query id are ranked together.  Queries without candidates
    have no rows.
    """
    column = F.col(vector_column)
    usable = F.col(id_column).isNotNull() & column.isNotNull() & ~F.exists(column, lambda x: x.isNull())
    rows = stored(
        vectors.where(usable).select(
            F.col(id_column).cast("bigint").alias("id"), column.cast("array<bigint>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        ),
        "vectors",
    )
    count, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = max(1, math.ceil(count / BLOCK)), max(1, math.ceil(asked / QUERY_BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Numbers from the stored files deal the rows out evenly, however many are equal.
    numbered = rows.withColumn("number", F.monotonically_increasing_id())
    candidates = numbered.select(
        (F.col("number") % blocks).cast("int").alias("block"), every(query_blocks).alias("query_block"), "id", "vector",
        F.lit(False).alias("is_query"),
    )
    queries = rows.where("is_query").distinct().select(
        every(blocks).alias("block"), F.pmod(F.xxhash64("id", "vector"), F.lit(query_blocks)).cast("int").alias("query_block"),
        "id", "vector", "is_query",
    )
    best = candidates.union(queries).groupBy("block", "query_block").applyInArrow(
        _searcher(k), "query_id bigint, id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
