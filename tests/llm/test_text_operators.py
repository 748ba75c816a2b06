"""Corpus operators on running text, against brute force on small made-up documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from velostar.llm import boilerplate, decontamination, encoding, language_model, near_duplicates, packing, toxicity
from velostar.llm.words import SPACES, hashed_words

SCHEMA = "doc_id bigint, text string, source string"


def _words(text):
    return (text or "").encode().lower().split()


def _sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: near copies with edits, exact copies, and odd rows."""
    rng = random.Random(7)
    out = []
    for group in range(6):
        base = _sentence(rng, 60).split()
        for copy in range(8):
            words = list(base)
            for _ in range(copy):
                words[rng.randrange(60)] = "".join(rng.choices("xyz", k=5))
            out.append((len(out), " ".join(words), f"host{group % 2}"))
        out.append((len(out), " ".join(base).upper(), "host0"))
    out += [(100, None, None), (101, "", "host0"), (102, " \t\n", "host1"), (103, "one", None), (104, "ONE", "host0"), (None, "one", "host0")]
    out += [(105, "é" * 5 + " naïve 東京 <|endoftext|> don't 42", "host1"), (106, _sentence(rng, 30_000), "host1")]
    return out


def _brute_force_groups(rows):
    """Each row's id, number of two-word shingles and smallest id that is linked with it."""
    def shingles(text):
        w = _words(text)
        return {tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for _, t, _ in rows]
    parent = list(range(len(rows)))

    def find(x):
        return x if parent[x] == x else find(parent[x])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                parent[find(i)] = find(j)
    names = {}
    for i, (doc, _, _) in enumerate(rows):
        if doc is not None:
            names[find(i)] = min(doc, names.get(find(i), doc))
    return Counter((doc, len(sets[i]), names.get(find(i))) for i, (doc, _, _) in enumerate(rows))


def test_near_duplicates_match_brute_force(spark, rows):
    got = near_duplicates.duplicate_groups(spark.createDataFrame(rows, SCHEMA), shingle_words=2).collect()
    assert Counter((r.id, r.n_shingles, r.component_id) for r in got) == _brute_force_groups(rows)


@pytest.mark.parametrize("block", [512, 100])
def test_no_link_is_lost_in_large_groups_of_distant_copies(spark, monkeypatch, block):
    """Most of these copies are linked through few others, and none through the text they were made from."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    rng = random.Random(block)
    rows = []
    for changed in (8, 9, 10):
        base = _sentence(rng, 200).split()
        for _ in range(700 if block == 512 else 250):
            words = list(base)
            for at in rng.sample(range(200), changed):
                words[at] = "".join(rng.choices("xyz", k=7))
            rows.append((len(rows), " ".join(words), "host"))
    got = near_duplicates.duplicate_groups(spark.createDataFrame(rows, SCHEMA), shingle_words=2).collect()
    want = _brute_force_groups(rows)
    assert len({r for _, _, r in want}) > 3
    assert Counter((r.id, r.n_shingles, r.component_id) for r in got) == want


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows + rows[:3], SCHEMA).withColumn("marked_id", F.lit("own"))
    kept = near_duplicates.drop_near_duplicates(docs, shingle_words=2)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 100, 101, 102, 103, 106} <= set(ids) and 104 not in ids


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.duplicate_groups(none).count() == 0
    assert boilerplate.drop_boilerplate(none).count() == 0
    assert packing.pack_examples(none, "doc_id", "text", cut=True).count() == 0
    assert language_model.score(none, language_model.train(none)).count() == 0
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_contamination(none, items).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score_toxicity(none, toxicity.learn_lexicon(none, labels)).count() == 0


def test_contamination_matches_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices(["a", "b", "ü", "7"], k=n))
    items = [(i, text(rng.choice([1, 4, 12, 20])) if i % 4 else text(15)) for i in range(12)] + [(12, None), (13, " ;"), (None, text(11))]
    items = [(i, t) for i, t in items if t is None or len(t.split()) > 3 or not t.strip()]
    docs = [(i, text(rng.randrange(60)), "x") for i in range(80)] + [(80, None, "x"), (81, "", "x")]
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = {}
    for doc, body, _ in docs:
        words, hit, found = word.findall((body or "").encode().lower()), set(), set()
        for name, item in items:
            w = word.findall((item or "").encode().lower())
            size = min(10, len(w))
            windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if w else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add("" if name is None else str(name))
        want[doc] = (len(words), len(hit), sorted(found))
    tables = spark.createDataFrame(docs, SCHEMA).withColumn("found", F.lit(1)), spark.createDataFrame(items, "item_id bigint, text string")
    for limit in (8_000_000, 100):  # one automaton, then several passes
        monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", limit)
        got = decontamination.find_contamination(*tables, keep=["doc_id"]).collect()
        assert {r.doc_id: (r.found.n_words, r.found.n_hit, r.found["items"]) for r in got} == want


def test_passages_are_cut_out(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"Before it, {passage}! And after it comes more text, enough of it to stay here.", "x"), (2, passage, "x"), (3, None, "x")], SCHEMA)
    items = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    left = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, items, max_share=0.6).collect()}
    assert left == {1: "Before it, ! And after it comes more text, enough of it to stay here.", 3: None}


def test_base_scores_use_exact_counts(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    counts = Counter(w for _, t, _ in rows for w in [*_words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in [*_words(t), None]) for _, t, _ in rows)
    for limit in (160_000_000, 20_000):
        monkeypatch.setattr(language_model, "PART_BYTES", limit)
        model = language_model.train(docs)
        scored = language_model.score(docs, model).collect()
        assert model.totals[:2] == (total, distinct) and (model.parts > 1) == (limit == 20_000)
        assert np.allclose(sorted(r.base_score for r in scored), want)
        assert all(r.score <= 0 and r.n_known == r.n_tokens for r in scored)


def test_filter_reads_counts_back(spark):
    docs = spark.createDataFrame([(1, "rare " + "common " * 500, "x")], SCHEMA)
    part = language_model.train(docs).load(0)
    levels = part.levels(part.words)
    assert (levels == language_model.level_of(part.counts)).mean() > 0.6
    assert (levels >= language_model.level_of(part.counts)).all()


def test_pairs_seen_once_raise_the_score(spark):
    model = language_model.train(spark.createDataFrame([(1, "red fox blue whale", "x")], SCHEMA))
    probes = spark.createDataFrame([(1, "red fox blue whale", "x"), (2, "fox red whale blue", "x")], SCHEMA)
    scores = {r.doc_id: r.score for r in language_model.score(probes, model).collect()}
    assert scores[1] > scores[2] + 0.1


@pytest.mark.parametrize("cut", [True, False])
def test_packing_keeps_every_token_once(spark, rows, cut):
    limits = packing.Limits(256, 8, 256)
    pieces = packing.pack_examples(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", limits=limits, cut=cut).toPandas()
    tokenizer = encoding.Vocabulary(encoding.read_vocabulary()).encoder.tokenizer
    want = Counter(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for _, t, _ in rows)
    pieces = pieces[pieces.id.notna() & (pieces.id != 103)].sort_values(["id", "start"])
    got = Counter(b"".join(ids) for _, ids in pieces.groupby("id").ids)
    assert not got - want and len(want) - len(got) <= 1
    sequences = pieces.groupby("sequence_id")
    assert sequences.length.sum().max() <= 256 and sequences.size().max() <= 8
    if not cut:
        assert (pieces[pieces.example_tokens <= 256].length == pieces[pieces.example_tokens <= 256].example_tokens).all()


def test_prompt_tokens_bear_no_loss(spark):
    # Made-up instruction pairs.
    pairs = spark.createDataFrame([(i, "say it " * 20, "yes") for i in range(10)], "id int, prompt string, answer string").coalesce(1)
    packed = packing.pack_examples(pairs, "id", "answer", "prompt", limits=packing.Limits(2048, 512, 4)).toPandas()
    assert packed.groupby("sequence_id").size().tolist() == [2] * 5


def test_toxic_terms_are_learned_and_disguises_seen(spark):
    # Made-up insults and harmless texts.
    rng = random.Random(1)
    docs = [(i, _sentence(rng, 40) + (" you stupid clown" if i % 5 == 0 else ""), "x") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(docs, SCHEMA), labels)
    probes = ["so stupid, a clown", "so 5tup1d, a clоwn", "a clown fish here and there", "nothing here", "", None]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(probes)], SCHEMA).withColumn("toxicity", F.lit("old"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(frame, lexicon).collect()}
    assert min(scores[0], scores[1]) > 0.7 > 0.5 > max(scores[2], scores[3], scores[4], scores[5])


def test_toxic_terms_of_a_minority_are_learned(spark):
    # Made-up insults; the second one also stands in two harmless texts.
    rng = random.Random(2)
    insult = lambda i: " crétin" if i % 25 == 0 or i in (1, 2) else " stupid clown" if i % 5 == 0 else ""
    docs = spark.createDataFrame([(i, _sentence(rng, 40) + insult(i), "x") for i in range(300)], SCHEMA)
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id bigint, toxic int"))
    probes = spark.createDataFrame([(0, _sentence(rng, 20) + " crétin", "x"), (1, _sentence(rng, 20), "x")], SCHEMA)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(probes, lexicon).collect()}
    assert scores[0] > 0.7 > 0.3 > scores[1]


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "All rights reserved by this site"
    pages = [(i, f"page {i} tells its own story at some length\n {notice} \n\nend {i}", "a") for i in range(20)]
    pages += [(100 + i, "the same page\npublished many times", "a") for i in range(30)]
    pages += [(200, None, "a"), (201, "", None), (202, notice, "b")]
    frame = spark.createDataFrame(pages, SCHEMA).withColumns({"site": F.lit(1), "dropped_lines": F.lit("x"), "host": F.lit(2)})
    got = {r.doc_id: (r.text, r.dropped_lines) for r in boilerplate.drop_boilerplate(frame).collect()}
    for doc, text, _ in pages:
        assert got[doc] == ((text.replace(f"\n {notice} ", ""), 1) if doc < 20 else (text, 0))


def test_lines_on_a_few_percent_of_a_site_go(spark):
    notice = "Subscribe to our letter"
    pages = [(i, f"page {i} tells its own story at some length" + (f"\n{notice}" if i % 40 == 0 else ""), "a") for i in range(400)]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in boilerplate.drop_boilerplate(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert got == {doc: (text.split("\n")[0], int(doc % 40 == 0)) for doc, text, _ in pages}


def test_chances_of_words_add_up_to_one(spark):
    rng = random.Random(9)
    text = " ".join(rng.choices([f"w{i}" for i in range(300)], weights=[1 / (i + 1) for i in range(300)], k=4000))
    model = language_model.train(spark.createDataFrame([(1, text, "x")], SCHEMA))
    part, totals = model.load(0), model.totals
    levels, none = language_model.level_of(part.counts), np.zeros(len(part.counts), np.uint8)
    _, known = language_model._log_probabilities(totals, part.counts, levels, none, none)
    _, unknown = language_model._log_probabilities(totals, none[:1], none[:1], none[:1], none[:1])
    assert 0.9 < (10**known).sum() + (totals.distinct + 1) * 10 ** unknown[0] < 1.1


def test_random_letters_score_below_text(spark):
    rng = random.Random(2)
    words = [_sentence(rng, 1) for _ in range(200)]
    texts = [(i, " ".join(rng.choices(words, k=100)), "x") for i in range(40)]
    model = language_model.train(spark.createDataFrame(texts[1:], SCHEMA))
    # Random letters made up for the test.
    probes = [texts[0], (100, " ".join("".join(rng.choices("mnopqrs", k=6)) for _ in range(100)), "x")]
    scores = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(probes, SCHEMA), model).collect()}
    assert scores[100] < scores[0] - 100


def test_words_hash_alike_wherever_they_stand():
    words = ["alpha", "b" * 3_000_000, "Beta", "gamma"] + ["alpha", "beta"] * 400_000
    blocks = list(hashed_words(pa.array([" ".join(words), "beta alpha", None]), SPACES))
    hashes = np.concatenate([b.hashes for b in blocks])
    assert len(hashes) == len(words) + 2
    alpha, beta = hashes[0], hashes[2]
    assert (hashes[4:-2:2] == alpha).all() and (hashes[5:-2:2] == beta).all() and hashes[-2:].tolist() == [beta, alpha]
    assert len(set(hashes.tolist())) == 4
