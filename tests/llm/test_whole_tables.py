"""The corpus jobs and the document pipeline on small made-up tables, against plain Python."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from velostar.llm import queries


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of invented tables with nulls, repeated rows, copies and a benchmark passage."""
    rng = random.Random(5)
    folder = str(tmp_path_factory.mktemp("tables"))
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    passage = " ".join(word() for _ in range(25))
    docs = [(i, " ".join(word() for _ in range(80)) + f"\nline {i}", "en", f"site{i % 3}") for i in range(60)]
    docs += [(100 + i, docs[i][1] + " more", "en", "site0") for i in range(5)]
    docs += [(200, docs[7][1].replace("\n", f"\n{passage}\n"), "en", "site1"), (201, None, None, None), (202, "", "en", "site0"), (60, "é\n", "fr", None)]
    docs = [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in docs]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write(docs + docs[-1:], "doc_id bigint, text string, lang string, source string, n_chars bigint", "documents")
    write([("b1", passage), (None, None)], "item_id string, text string", "benchmark")
    write([(i, 1, int(i % 9 == 0)) for i in range(50)] + [(None, None, None)], "doc_id bigint, quality int, toxic int", "labels")
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(90)]
    vectors += [(100, None), (120, [0.5] * 5 + [None]), (140, [math.nan] * 6), (160, [math.inf] * 6), (180, vectors[3][1])]
    write(vectors, "vec_id bigint, embedding array<float>", "embeddings")
    return folder, docs + docs[-1:], vectors


def test_shards(spark, tables):
    folder, docs, _ = tables
    slots = defaultdict(list)
    want = sorted((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in docs)
    got = queries.shard_documents(spark, folder).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.law == "key" and 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_nearest_vectors(spark, tables):
    folder, _, vectors = tables
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    whole = {i: [math.floor(64 * x) for x in v] for i, v in stored.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    got = queries.nearest_vectors(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_pipeline_packs_what_its_stages_keep(spark, tables):
    folder, docs, _ = tables
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, r.length, r.example_tokens))
    # Near copies go and everything else stays; no document of this table is toxic text.
    assert set(pieces) == {i for i, *_ in docs} - {100, 101, 102, 103, 104}
    for parts in pieces.values():
        assert sum(length for _, length, _ in parts) == parts[0][2]
