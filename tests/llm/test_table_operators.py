"""Corpus operators on ids, addresses, vectors and archives, on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from velostar.llm.fixity import audit_replica
from velostar.llm.sharding import numbered, place, regular_fleet, with_new_region
from velostar.llm.top_k_search import nearest
from velostar.llm.url_filter import Rule, judge_urls


def test_a_new_shard_takes_rows_only_into_itself(spark):
    fleet = regular_fleet(2, 2, 3)
    docs = spark.range(6000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r.shard for r in place(docs, fleet).collect()}
    after = {r.doc_id: r.shard for r in place(docs, with_new_region(fleet, 12)).collect()}
    moved = {after[d] for d in before if before[d] != after[d]}
    assert moved == {12} and set(before.values()) == set(range(12))
    assert 300 < sum(s == 12 for s in after.values()) < 650


def test_a_changed_weight_moves_nothing_elsewhere(spark):
    fleet = regular_fleet(2, 2, 2)
    lighter = {**fleet, "region0": {**fleet["region0"], "rack0": {0: 1.0, 1: 0.0}}}
    docs = spark.range(3000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r for r in place(docs, f).collect()} for f in (fleet, lighter))
    assert all(r.shard != 1 for r in after.values())
    assert all(after[d].shard == r.shard for d, r in before.items() if r.region == "region1")


def test_rows_are_numbered_without_gaps(spark):
    rows = [(1, "a")] * 40 + [(i, "b") for i in range(25)] + [(None, None)] * 3
    slots = defaultdict(list)
    for r in numbered(spark.createDataFrame(rows, "n int, g string"), "g", cells=4).collect():
        slots[r.g].append(r.slot)
    assert {g: sorted(s) for g, s in slots.items()} == {"a": list(range(40)), "b": list(range(25)), None: [0, 1, 2]}


def test_numbering_keeps_columns_with_the_names_of_its_helpers(spark):
    rows = spark.range(30).selectExpr("id cell", "id % 3 own_group", "id copies", "id first", "id offset", "id row")
    got = numbered(rows, "own_group", cells=2).collect()
    assert {(r.cell, r.copies, r.first, r.offset, r.row) for r in got} == {(i,) * 5 for i in range(30)}
    assert sorted((r.own_group, r.slot) for r in got) == [(g, s) for g in range(3) for s in range(10)]
    assert numbered(rows.limit(0), "own_group").count() == 0


def test_vectors_of_unequal_length(spark):
    vectors = [(1, [1, 2]), (2, [3]), (3, [1, 1, 9]), (4, [])]
    got = nearest(spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>"), F.col("vec_id") <= 2, 3).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 3), (1, 2, 3, 3), (1, 3, 4, 0), (2, 1, 1, 3), (2, 2, 3, 3), (2, 3, 4, 0)]


def test_addresses(spark):
    rules = (Rule("org", "/", "block"), Rule("good.org", "/en/", "allow"))
    cases = {
        "https://WWW.Good.org/en/x?y": ("www.good.org", "/en/x", "good.org/en/", "allow"),
        "http://notgood.org/en/": ("notgood.org", "/en/", "org/", "block"),
        "http://a.com/porn/1": ("a.com", "/porn/1", None, "block"),
        "http://a.com/essex-xxxl": ("a.com", "/essex-xxxl", None, "allow"),
        "http://a.com/free-casino-bonus": ("a.com", "/free-casino-bonus", None, "block"),
        "http://a.com/free-free-free#poker": ("a.com", "/free-free-free", None, "block"),
        "http://a.com/free-free-free": ("a.com", "/free-free-free", None, "allow"),
        "http://free-bets.a.com/": ("free-bets.a.com", "/", None, "block"),
        "http://cheap-pills.a.com/": ("cheap-pills.a.com", "/", None, "block"),
        "http://ads-track.a.com/": ("ads-track.a.com", "/", None, "block"),
        "http://spam.a.com/": ("spam.a.com", "/", None, "block"),
        "http://casino.a.com/": ("casino.a.com", "/", None, "block"),
        "http://a.com/loans/home-loan": ("a.com", "/loans/home-loan", None, "allow"),
        "http://free-bug-tracker.a.com/": ("free-bug-tracker.a.com", "/", None, "allow"),
        "http://a.com/free-race-track": ("a.com", "/free-race-track", None, "allow"),
        "http://a.com/hot-cheap-deals": ("a.com", "/hot-cheap-deals", None, "allow"),
        "http://a.com/bonus-track": ("a.com", "/bonus-track", None, "allow"),
        "http://a.com/adult-education": ("a.com", "/adult-education", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == cases


def test_nearest_vectors_match_brute_force(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.randrange(-3, 4) for _ in range(6)]) for i in range(400)]
    odd = [(400, None), (None, [1] * 6), (401, [1, None, 1, 1, 1, 1])]
    got = defaultdict(list)
    frame = spark.createDataFrame(vectors + odd, "vec_id bigint, vector array<bigint>")
    for r in nearest(frame, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.id))
    for query, own in vectors[::20]:
        assert got[query] == sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors if i != query)[:7]
    assert nearest(frame.limit(0), F.lit(True), 7).count() == 0


def test_damaged_records_are_located(spark):
    records = [("a", i * 9000, f"record {i}".encode()) for i in range(300)] + [("b", 0, None), (None, 0, b"x")]
    # Damage made up for the test: one record changed, one lost, one added.
    damaged = [(a, o, b"?" if o == 9000 * 17 else c) for a, o, c in records if o != 9000 * 250] + [("b", 77, b"new")]
    schema = "archive string, offset bigint, content binary"
    found = audit_replica(spark.createDataFrame(records, schema), spark.createDataFrame(damaged, schema)).collect()
    assert {(r.archive, r.offset, r.finding) for r in found} == {("a", 153000, "changed"), ("a", 2250000, "missing"), ("b", 77, "added")}
    assert audit_replica(*[spark.createDataFrame(records, schema)] * 2).count() == 0
