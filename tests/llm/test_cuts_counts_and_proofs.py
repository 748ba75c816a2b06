"""Fill-in-the-middle cuts, prefix token counts and manifest proofs, against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velostar.llm import fill_in_middle as fim
from velostar.llm import manifest, queries, token_counts

LONG = "\n" * 70_000 + "no line feed " * 100_000

TEXTS = [
    None, "", "\n", "one line", "a\nb\n\nc", "é東京\nnaïve\r\nend\n", "holds <S> itself\nx\n", "x" * 500 + "\ny\n" + "z\n" * 300, "<\nP>\n<P\n>", LONG,
]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _write_documents(spark, folder, rows):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    rng = random.Random(4)
    rows = [(i, t, ("en", None, "Ä")[i % 3], "s", len(t or "")) for i, t in enumerate(TEXTS * 3)]
    rows += [(1000 + i, "".join(rng.choices("ab \n", k=rng.randrange(60))), "de", None, None if i % 5 == 0 else i) for i in range(60)]
    rows += [(None, "null id\n", "en", "s", 1), (None, "null id\n", "en", "s", 1), (5000, "alone", "one", "s", 5)]
    return rows, _write_documents(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_every_boundary_is_read_back_from_the_line_index(spark):
    rng = random.Random(1)
    steps = [rng.choice((0, 1, 3, 80, 5000)) for _ in range(3000)] + [7] * 3000
    offsets = np.cumsum([0, *steps])
    segments, residuals = fim.fit_segments(offsets)
    assert abs(residuals).max() <= fim.ERROR + 1 and len(segments) < 2000
    texts = ["".join("x" * rng.randrange(400) + "\n" for _ in range(200)) + "é", "", None, "é\n\nü"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("index", fim.line_index("text"))
    every = F.transform(F.sequence(F.lit(0), fim.line_count(F.col("index")).cast("int")), lambda n: fim.boundary(F.col("index"), n))
    for row in frame.select("text", every.alias("ends")).collect():
        ends = [m.end() for m in re.finditer(r"[^\n]*\n|[^\n]+", row.text or "")]
        assert row.ends == [0, *ends]


def test_middles_move_last_and_come_back(spark, documents):
    rows, folder = documents
    got = {r.doc_id: tuple(r)[1:] for r in queries.middles_to_fill(spark, folder).collect()}
    for doc_id, text, *_ in rows:
        if doc_id is None:
            continue
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        n = len(lines)
        h = [int(_sha(f"7:{doc_id}")[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or re.search("<[PSM]>", text):
            want = (n, "plain", None, None, _sha(text), _sha(text))
        else:
            form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
            if h[3] % 100 < 50:
                form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
            want = (n, form, len(prefix), len(middle), _sha(output), _sha(text))
        assert got[doc_id] == want
    clashing = spark.createDataFrame([(1, "a\nb", "old")], "doc_id int, text string, output string")
    assert fim.fill_in_middle(clashing, percent=0).columns == ["doc_id", "text", "lines", "form", "prefix_chars", "middle_chars", "output"]
    assert fim.fill_in_middle(clashing, percent=0).first().output == "a\nb"
    assert fim.fill_in_middle(clashing.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))


def test_counts_at_every_prefix_equal_the_encoded_prefix(tokenizer):
    counter = token_counts.PrefixCounter(tokenizer.to_str())
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "'re", "'ve", "'l", "l", "don't", "hello", " world", "é", "東京", "123", "!!", "…", "<|endoftext|>",
             "<|end", "\x1c", "　", "-" * 20, " " * 9, "\r\n", "́", "😀"]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))
        want = [len(tokenizer.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)]
        assert np.cumsum(np.frombuffer(counter.steps(text), np.int8)).tolist() == want, text


def test_token_counts_answer_budgets(spark, documents, tokenizer):
    rows, folder = documents
    texts = {i: t or "" for i, t, *_ in rows}
    for r in queries.document_tokens(spark, folder).collect():
        n = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 512)
    text = "Prefixes of unbelievable texts, 12345 of them."
    frame = spark.createDataFrame([(text, "old"), (None, "old")], "text string, n_tokens string")
    counted = token_counts.count_tokens(frame)
    read = counted.select("n_tokens", *(token_counts.longest_prefix("token_steps", F.lit(n)).alias(f"fit{n}") for n in (0, 5, 99)),
                          token_counts.tokens_before("token_steps", F.lit(20)).alias("before"))
    counts = [len(tokenizer.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
    fit5 = max(n for n, c in enumerate(counts) if c <= 5)
    assert [tuple(r) for r in read.collect()] == [(counts[-1], 0, fit5, len(text), counts[20]), (0, 0, 0, 0, 0)]
    assert token_counts.count_tokens(frame.limit(0)).count() == 0


def _tree(leaves):
    """Root and, per leaf, the siblings before and behind on every level."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            family = nodes[at[i] // 2 * 2 : at[i] // 2 * 2 + 2]
            path.append(("".join(family[: at[i] % 2]), "".join(family[at[i] % 2 + 1 :])))
            at[i] //= 2
        nodes = [_sha("".join(nodes[n : n + 2])) for n in range(0, len(nodes), 2)]
    return nodes[0], paths


def test_manifest_matches_plain_trees(spark, documents):
    rows, folder = documents

    def leaf(row, more=0):
        doc_id, text, lang, source, n_chars = row
        values = (doc_id, source, lang, n_chars if n_chars is None else n_chars + more, text)
        return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {lang: _tree([leaf(r) for r in trees[lang]]) for lang in names}
    root, above = _tree([grown[lang][0] for lang in names])
    want = []
    for lang, rest in zip(names, above):
        for row, path in zip(trees[lang], grown[lang][1]):
            folded = leaf(row, 1 if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0 else 0)
            for before, behind in path + rest:
                folded = _sha(before + folded + behind)
            proof = _sha("".join(a + b for a, b in path + rest))
            want.append((row[0], leaf(row), grown[lang][0], root, proof, folded, folded == root))
    got = [tuple(r) for r in queries.verified_manifest(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {verified for *_, verified in got} == {True, False}
    # Small blocks make these few rows take several rounds.
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    built = manifest.build_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], "lang", "doc_id", levels=2)
    whole = [tuple(r) for r in built.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings("proof"), 256)).collect()]
    assert sorted(whole, key=repr) == sorted([w[:5] for w in want], key=repr)


def test_manifest_of_nothing_and_with_clashing_names(spark):
    frame = spark.createDataFrame([("a", 1, "old")], "tree string, position int, root string")
    built = manifest.build_manifest(frame, ["tree"], "tree", "position")
    assert built.columns == ["tree", "position", "leaf", "subroot", "root", "proof"]
    row = built.first()
    assert row.leaf == row.subroot == row.root == _sha("1:a") and row.proof == []
    assert manifest.build_manifest(frame.limit(0), ["tree"], "tree", "position").count() == 0
