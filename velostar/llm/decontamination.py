"""Removal of benchmark passages from training text, by a suffix automaton.

All test items are put into one generalised suffix automaton over words.  It
is read along each training text and tells, after every word, the longest run
of words ending there that also stands in some item.  A run of ``window`` words
or more is contamination, and so is a whole item of fewer words.

Most training words occur in no item.  They are told apart for a whole batch at
once, and the automaton only visits runs of known words that are long enough.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .words import PUNCTUATION, WordBlock, hashed_words, slices

#: An automaton is made for at most so many bytes of items (about 500 bytes of
#: memory per word); more items take further passes over the texts.
AUTOMATON_BYTES = 8_000_000

_FOUND = "struct<spans:array<struct<start:bigint,end:bigint>>,n_words:bigint,n_hit:bigint,items:array<string>>"

_FOUND_TYPE = pa.struct([
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
])


class ItemAutomaton:
    """Generalised suffix automaton over the word hashes of test items."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        paths = []
        vocabulary: dict[int, int] = {}
        for name, hashes in items:
            if not len(hashes):
                continue
            words = [vocabulary.setdefault(h, len(vocabulary)) for h in hashes.tolist()]
            paths.append((name, words))
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: list[set[str]] = [set() for _ in self.next]
        self.endings: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for name, words in paths:
            self._name(name, words)
        # A state's short items include those of its suffixes, shortest state first.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.endings[state] = self.endings[state] + self.endings[self.link[state]]
        known = sorted(vocabulary.items())
        self.known = np.array([h for h, _ in known], np.uint64)
        self.number = np.array([n for _, n in known], np.int64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True
        self.shortest = min([window, *(len(words) for _, words in paths)])

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state``'s longest string and ``word``, split off if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the item prefix that ends in state ``last``."""
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _at_window(self, state: int) -> int:
        """The suffix state that holds the last ``window`` words."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _name(self, name: str, words: list[int]) -> None:
        """Note the item at each of its windows, or at its end if it is short."""
        state = 0
        for position, word in enumerate(words, 1):
            state = self.next[state][word]
            if position >= self.window:
                self.items[self._at_window(state)].add(name)
        if len(words) < self.window:
            self.endings[state].append((len(words), name))

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """The automaton's number of each word, -1 for words in no item."""
        numbers = np.full(len(hashes), -1, np.int64)
        some = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.known, hashes[some]), len(self.known) - 1)
        same = self.known[at] == hashes[some]
        numbers[some[same]] = self.number[at[same]]
        return numbers

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, Iterable[str]]]:
        """Runs of words that are contamination: start, end and the items there."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state][word]
            length += 1
            if length >= self.window:
                yield end - length, end, self.items[self._at_window(state)]
            for size, name in self.endings[state]:
                if size <= length:
                    yield end - size, end, (name,)


def _known_runs(automaton: ItemAutomaton, block: WordBlock) -> Iterator[tuple[int, int, list[int]]]:
    """Row, first word and numbers of each run of known words within one text."""
    numbers = automaton.numbered(block.hashes)
    known = np.concatenate(([False], numbers >= 0, [False]))
    edge = np.zeros(len(numbers) + 1, bool)
    edge[block.rows] = True
    starts = np.flatnonzero(known[1:] & (~known[:-1] | edge))
    ends = np.flatnonzero(known[:-1] & (~known[1:] | edge))
    long = ends - starts >= automaton.shortest
    starts, ends = starts[long], ends[long]
    for row, start, end in zip(np.searchsorted(block.rows, starts, side="right") - 1, starts, ends):
        yield int(row), int(start), numbers[start:end].tolist()


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _finder(shared, text_column: str, keep: list[str]) -> Callable:
    """Batches of texts to the kept columns and ``found``, to which this automaton's matches are added."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton: ItemAutomaton = shared.value
        for batch in slices(batches):
            n_words = np.zeros(batch.num_rows, np.int64)
            spans: dict[int, list] = {}
            items: dict[int, set] = {}
            for row, before in enumerate(batch.column("found").to_pylist() if "found" in batch.schema.names else ()):
                if before["items"]:
                    spans[row] = [(s["start"], s["end"]) for s in before["spans"]]
                    items[row] = set(before["items"])
            for block in hashed_words(batch.column(text_column), PUNCTUATION):
                n_words[block.first : block.first + len(block.rows) - 1] = np.diff(block.rows)
                for row, first, words in _known_runs(automaton, block):
                    offset = first - int(block.rows[row])
                    for start, end, names in automaton.matches(words):
                        spans.setdefault(block.first + row, []).append((offset + start, offset + end))
                        items.setdefault(block.first + row, set()).update(names)
            found = []
            for row, n in enumerate(n_words.tolist()):
                own = _merged(spans.get(row, ()))
                found.append({
                    "spans": [{"start": s, "end": e} for s, e in own], "n_words": n,
                    "n_hit": sum(e - s for s, e in own), "items": sorted(items.get(row, ())),
                })
            yield pa.record_batch({n: batch.column(n) for n in keep} | {"found": pa.array(found, _FOUND_TYPE)})

    return find


def _automata(benchmark: DataFrame, item_column: str, text_column: str, window: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, each for about ``AUTOMATON_BYTES`` of their texts."""
    items = benchmark.select(
        F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("name"), F.col(text_column).cast("string").alias("text")
    ).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / AUTOMATON_BYTES))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        hashes: list[np.ndarray] = []
        for block in hashed_words(pa.array([r.text for r in rows], pa.string()), PUNCTUATION):
            hashes += np.split(block.hashes, block.rows[1:-1])
        yield ItemAutomaton(((r.name, h) for r, h in zip(rows, hashes)), window)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    keep: list[str] | None = None,
    cut: bool = False,
) -> DataFrame:
    """Locate benchmark passages in every document.

    Words are runs of ASCII digits and letters and all other than ASCII
    characters, with A-Z taken as a-z.  Returns the columns of ``docs`` (or those
    in ``keep``) and a struct ``found``: ``spans`` (first word and word after the
    last of each matching stretch, counted from 0), ``n_words``, ``n_hit`` (words
    within the stretches) and ``items`` (ids of the items found, sorted as text).
    A column of ``docs`` named ``found`` is replaced.  A null text has no words;
    null and blank items match nothing; an item without an id goes by "".  With
    ``cut``, the stretches are removed from the returned texts.
    """
    spark = docs.sparkSession
    current = docs.drop("found").withColumn(text_column, F.col(text_column).cast("string"))
    keep = [c for c in keep or docs.columns if c != "found"]
    no_match = F.lit(None).cast(_FOUND).alias("found")
    automata = _automata(benchmark, item_column, item_text_column, window)
    automaton = next(automata)
    for following in automata:
        every = [c for c in current.columns if c != "found"]
        schema = current.select(*every, no_match).schema
        found = _finder(spark.sparkContext.broadcast(automaton), text_column, every)
        current, automaton = stored(current.mapInArrow(found, schema), "found"), following
    schema = current.select(*keep, no_match).schema
    find = _finder(spark.sparkContext.broadcast(automaton), text_column, keep)
    remove = _remover(text_column)
    return current.mapInArrow((lambda batches: remove(find(batches))) if cut else find, schema)


def _remover(text_column: str) -> Callable:
    """Batches with ``found`` to the same with the found stretches cut out of the texts."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = batch.column("found").field("spans").to_pylist()
            texts = batch.column(text_column).to_pylist()
            for block in hashed_words(batch.column(text_column), PUNCTUATION):
                for row in range(len(block.rows) - 1):
                    if not spans[block.first + row]:
                        continue
                    at, end = int(block.bounds[row]), int(block.bounds[row + 1])
                    pieces = []
                    for span in spans[block.first + row]:
                        first = int(block.rows[row]) + span["start"]
                        last = int(block.rows[row]) + span["end"] - 1
                        pieces.append(block.data[at : block.starts[first]].tobytes())
                        at = int(block.ends[last])
                    pieces.append(block.data[at:end].tobytes())
                    texts[block.first + row] = b"".join(pieces).decode()
            columns = dict(zip(batch.schema.names, batch.columns))
            columns[text_column] = pa.array(texts, pa.string())
            yield pa.record_batch(columns)

    return remove


def remove_contamination(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.5, text_column: str = "text", **options) -> DataFrame:
    """Cut benchmark passages out of the documents and drop what was mostly benchmark.

    A document goes when the passages make up more than ``max_share`` of its
    words.  Texts without passages stay as they are, null ones too.  Takes the
    options of :func:`find_contamination` and returns the columns of ``docs``.
    """
    found = find_contamination(docs, benchmark, text_column=text_column, cut=True, **options)
    return found.where(F.col("found.n_hit") <= F.lit(max_share) * F.col("found.n_words")).drop("found")
