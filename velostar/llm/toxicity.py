"""Toxicity scores from a weighted lexicon, matched in folded text.

Before matching, letters that look alike become one (accents, Greek and Cyrillic
doubles, digits and signs written for letters), and everything else becomes a
blank.  One Aho-Corasick automaton then finds all terms of the lexicon, whole words
or beginnings of words, and the phrases in which a term is harmless.  The weights
found are added up and divided by the square root of the text's length, so that
neither one slip in a book nor a long text as such counts as toxic.

The lexicon is learned from labelled texts: beginnings of words and words that
occur mostly in toxic ones, weighted by their log odds less a margin for chance.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.operators.joins import bounded_broadcast

from .tables import stored
from .words import slices

#: Labelled texts that the lexicon is learned from, at most; chosen by a hash of the id.
TRAINING_TEXTS = 20_000

#: Phrases in which a word that may be on the lexicon is harmless.
HARMLESS_PHRASES = (
    "clown fish", "pond scum", "scum line", "trash bag", "trash bags", "trash bin", "trash can", "trash cans", "trash collection",
)

#: Letters, digits and signs used in place of the Latin letters they resemble.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "а": "a", "в": "b", "е": "e", "і": "i", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}

#: Share of the toxic texts that must contain a term.
MIN_SHARE = 0.01
#: Smallest weight of a term.  This and the margin did best in cross-validation.
MIN_WEIGHT = 1.5
#: Standard errors taken off a term's log odds, so that rare words count for little.
MARGIN = 1.5

#: Shortest and longest beginning of a word that may be a term.
_STEM = range(4, 9)


class _Folding(dict):
    """Translation table that works out each character when it first occurs."""

    def __missing__(self, code: int) -> str:
        out = ""
        for c in unicodedata.normalize("NFKD", chr(code).lower()):
            c = LOOKALIKES.get(c, c)
            out += c if c.isalpha() else "" if unicodedata.combining(c) else " "
        self[code] = out
        return out


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The text's words in plain letters, with a blank before and after each."""
    return f" {(text or '').translate(_FOLDING)} "


class Lexicon(NamedTuple):
    """Terms with weights, harmless phrases, and the line between scores.

    A term starts with a blank; it ends with one if it is a whole word.
    """

    terms: dict[str, float]
    harmless: tuple[str, ...]
    slope: float
    offset: float


class Matcher:
    """Adds up the weights of the terms in a text."""

    def __init__(self, terms: dict[str, float], harmless: tuple[str, ...]):
        self.automaton = ahocorasick.Automaton()
        for term, weight in terms.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in harmless:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        self.automaton.make_automaton()
        self.empty = len(self.automaton) == 0

    def density(self, text: str | None) -> float:
        """Weight of all terms by the square root of the number of words."""
        folded = fold(text)
        hits = [] if self.empty else [(end - size + 1, end, weight) for end, (size, weight) in self.automaton.iter(folded)]
        if not hits:
            return 0.0
        harmless = [(start, end) for start, end, weight in hits if not weight]
        weight = sum(w for start, end, w in hits if w and not any(a <= start and end <= b for a, b in harmless))
        return weight / math.sqrt(max(1, len(folded.split())))


def _terms(text: str | None) -> set[str]:
    """All possible terms in a text."""
    terms = set()
    for word in set(re.findall(r"\S+", fold(text))):
        terms.update(f" {word[:n]}" for n in _STEM if n <= len(word))
        terms.add(f" {word} ")
    return terms


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (text, toxic) to terms with the number of texts of either kind."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[toxic].update(_terms(text.as_py()))
        for toxic, counter in enumerate(counts):
            yield pa.record_batch({
                "term": pa.array(counter.keys(), pa.string()), "toxic": pa.array([toxic] * len(counter), pa.int32()),
                "n": pa.array(counter.values(), pa.int64()),
            })


def _chosen(counts: list, texts: int, toxic_texts: int) -> dict[str, float]:
    """Terms typical of toxic texts, with their weights.

    Of beginnings of the same words, the longest that still covers nine in ten of
    the texts stands for all.
    """
    toxic = {r.term: r.toxic for r in counts}
    clean_texts = texts - toxic_texts
    weights = {
        r.term: math.log((r.toxic + 0.5) / (toxic_texts + 1)) - math.log((r.clean + 0.5) / (clean_texts + 1))
        - MARGIN * math.sqrt(1 / (r.toxic + 0.5) + 1 / (r.clean + 0.5))
        for r in counts
    }
    terms: dict[str, float] = {}
    for term in sorted(t for t in weights if weights[t] >= MIN_WEIGHT):
        if any(term[:n] in terms for n in range(2, len(term))):
            continue
        longer = [t for t in weights if t.startswith(term) and toxic[t] >= 0.9 * toxic[term]]
        best = max(longer, key=len)
        terms[best] = weights[best]
    return terms


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through one feature, lightly regularised."""
    design = np.stack([x, np.ones(len(x))], axis=1)
    weights = np.array([0.0, -2.0])
    ridge = np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + ridge, design.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    harmless: tuple[str, ...] = HARMLESS_PHRASES,
    training_texts: int = TRAINING_TEXTS,
) -> Lexicon:
    """Learn terms, weights and the score curve from labelled documents.

    At most ``training_texts`` labelled ids are used.  Rows with a null id or label
    are left out; an id labelled both ways counts as toxic.  Without toxic
    examples the lexicon is empty and every score is low.
    """
    known = labels.select(F.col(id_column).alias("labelled_id"), F.col(label_column).cast("int").alias("toxic")).dropna()
    sample = known.groupBy("labelled_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(training_texts)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    marked = bounded_broadcast(stored(sample, "labels"))
    training = stored(texts.join(marked, F.col("id") == F.col("labelled_id")).select("text", "toxic"), "training")
    n, toxic = training.agg(F.count("*"), F.sum("toxic")).first()
    toxic = toxic or 0
    if not toxic:
        return Lexicon({}, harmless, 1.0, -4.0)
    counted = (
        training.mapInArrow(_count_terms, "term string, toxic int, n bigint").groupBy("term")
        .agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"))
        # A text has few terms, so few of them stand in one of a hundred toxic texts.
        .where((F.col("toxic") >= 3) & (F.col("toxic") >= MIN_SHARE * toxic))
    )
    terms = _chosen(counted.collect(), n, toxic)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms, harmless)
        for batch in slices(batches):
            yield pa.record_batch({"x": [matcher.density(t.as_py()) for t in batch.column(0)], "y": batch.column(1).cast(pa.float64())})

    points = training.mapInArrow(measure, "x double, y double").toArrow()
    return Lexicon(terms, harmless, *_fit_line(points.column("x").to_numpy(), points.column("y").to_numpy()))


def _scorer(lexicon: Lexicon, text_column: str, keep: list[str]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon.terms, lexicon.harmless)
        for batch in slices(batches):
            x = np.array([matcher.density(t.as_py()) for t in batch.column(text_column)], float)
            toxicity = 1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.offset, -30, 30)))
            yield pa.record_batch({c: batch.column(c) for c in keep} | {"toxicity": pa.array(toxicity)})

    return score


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity`` to every document: from 0 to 1, higher for more toxic texts.

    Whole texts are read; null and empty ones score like texts without any term.
    Returns the columns of ``docs`` (or those in ``keep``); an existing column
    ``toxicity`` is replaced.
    """
    keep = [c for c in keep or docs.columns if c != "toxicity"]
    texts = docs.withColumn(text_column, F.col(text_column).cast("string"))
    schema = texts.select(*keep, F.lit(None).cast("double").alias("toxicity")).schema
    return texts.mapInArrow(_scorer(lexicon, text_column, keep), schema)
