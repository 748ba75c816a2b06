"""Scores of texts under a word-pair language model held in a Bloom filter.

The model is a log-frequency Bloom filter.  An n-gram seen c times is entered
once for each level from 1 to about log(c), so its count is read back, to within
a factor of ``GROWTH``, by probing level after level until one is missing.
The filter is cut into blocks; an n-gram's bits all lie in one, so Spark tasks
build the blocks apart and a probe touches little memory.

Words and pairs enter whatever their count.  Workers get the model by broadcast, in
parts of at most ``PART_BYTES``.  A larger corpus makes more parts, each read over the
texts in a pass of its own, so the memory needed doesn't grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .words import SPACES, hashed_words, mix, slices

#: Ratio between the counts of neighbouring levels.
GROWTH = 1.5
#: Filter bits per entry and bits set for each: one probe in 100 finds what isn't there.
BITS_PER_ENTRY, PROBES = 10, 5
#: Largest part of the model that is broadcast at once.
PART_BYTES = 160_000_000
#: Weight of the word-pair estimate against that of the single word.
PAIR_WEIGHT = 0.5

_BLOCK_BITS = 1 << 20
#: The bits of a hash, after the lowest, that choose its part; the upper half chooses its block.
_PART_BITS = (1 << 31) - 1
#: The lowest bit of an n-gram's hash is 0 for a word and 1 for a pair.
_PAIR = np.uint64(1)
_END = mix(np.array([0xE0D], np.uint64))[0] & ~_PAIR

_LEVEL_STARTS = np.array([math.ceil(GROWTH**n - 1e-9) for n in range(90)], float)
#: The middle of the counts that share a level; level 0 stands for none.
_LEVEL_COUNTS = np.concatenate(([0.0], (_LEVEL_STARTS[:-1] + np.maximum(_LEVEL_STARTS[1:] - 1, _LEVEL_STARTS[:-1])) / 2))


def level_of(counts: np.ndarray) -> np.ndarray:
    """Level of each count; 0 for 0."""
    return np.searchsorted(_LEVEL_STARTS, counts, side="right")


def _seeds(grams: np.ndarray, level: int | np.ndarray) -> np.ndarray:
    """What the positions of each n-gram's bits for a level follow from."""
    return mix(grams + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))


def _position(seeds: np.ndarray, probe: int) -> np.ndarray:
    """Where, within its block, the bit of one probe lies."""
    step = (seeds >> np.uint64(32)) | np.uint64(1)
    return ((seeds + np.uint64(probe) * step) & np.uint64(_BLOCK_BITS - 1)).astype(np.int64)


def _block_of(grams: np.ndarray, blocks: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)


class ModelPart(NamedTuple):
    """A share of the model: some of the n-grams, chosen by hash."""

    part: int
    parts: int
    #: Filter blocks, one row of bytes each.
    blocks: np.ndarray
    #: Sorted word hashes and their exact counts.
    words: np.ndarray
    counts: np.ndarray

    def own(self, grams: np.ndarray) -> np.ndarray:
        return ((grams >> np.uint64(1)) & np.uint64(_PART_BITS)) % np.uint64(self.parts) == self.part

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Level of each n-gram, by probing upwards until a level is missing."""
        found = np.zeros(len(grams), np.uint8)
        filter_bytes = self.blocks.reshape(-1)
        left = np.flatnonzero(self.own(grams)) if self.parts > 1 else np.arange(len(grams))
        level = 0
        while len(left):
            level += 1
            seeds = _seeds(grams[left], level)
            start = _block_of(grams[left], len(self.blocks)) * (_BLOCK_BITS // 8)
            for probe in range(PROBES):
                position = _position(seeds, probe)
                there = (filter_bytes[start + (position >> 3)] >> (position & 7).astype(np.uint8) & 1).astype(bool)
                left, seeds, start = left[there], seeds[there], start[there]
            found[left] = level
        return found


class WordReader:
    """Exact counts and filter levels of words, each word probed once per task."""

    def __init__(self, part: ModelPart):
        self.part = part
        self.known_levels = np.zeros(len(part.words) + 1, np.uint8)

    def read(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact count (0 for words never seen or of another part) and level of each word."""
        part, end = self.part, len(self.part.words)
        at = np.searchsorted(part.words, words)
        at[at < end] = np.where(part.words[at[at < end]] == words[at < end], at[at < end], end)
        new = np.flatnonzero((self.known_levels[at] == 0) | (at == end))
        levels = part.levels(words[new])
        self.known_levels[at[new]] = levels
        self.known_levels[end] = 0
        out = self.known_levels[at]
        out[new] = levels
        counts = np.zeros(len(words), np.int64)
        counts[at < end] = part.counts[at[at < end]]
        return counts, out


class Totals(NamedTuple):
    """Sums over the training texts."""

    tokens: int
    distinct: int
    seen_once: int


class LanguageModel(NamedTuple):
    """Totals, and the parts one after another."""

    totals: Totals
    parts: int
    load: Callable[[int], ModelPart]


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: its first row, the hashes of its words with an end after each text, and row bounds."""
    for block in hashed_words(texts, SPACES):
        n = len(block.rows) - 1
        bounds = block.rows + np.arange(n + 1)
        tokens = np.full(bounds[-1], _END)
        inside = np.ones(len(tokens), bool)
        inside[bounds[1:] - 1] = False
        tokens[inside] = block.hashes & ~_PAIR
        yield block.first, tokens, bounds


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before; a text's first follows an end."""
    before = np.concatenate((np.array([_END]), tokens[:-1]))
    return mix(before * np.uint64(3) + tokens) | _PAIR


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of texts to their n-grams with counts, summed within blocks of text."""
    for batch in slices(batches):
        for _, tokens, _ in _tokens(batch.column(0)):
            for grams in (tokens, _pairs(tokens)):
                distinct, counts = np.unique(grams, return_counts=True)
                yield pa.record_batch({"gram": distinct.view(np.int64), "n": counts.astype(np.int32)})


def _build_blocks(blocks: int) -> Callable:
    """Rows of (block, n-gram, count), grouped by task, to filled filter blocks."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled: dict[int, np.ndarray] = {}
        for batch in slices(batches, 1 << 20):
            block = batch.column(0).to_numpy()
            grams = batch.column(1).to_numpy().view(np.uint64)
            levels = level_of(batch.column(2).to_numpy())
            order = np.argsort(block, kind="stable")
            block, grams, levels = block[order], grams[order], levels[order]
            for n, start, end in zip(*np.unique(block, return_index=True), [*np.flatnonzero(np.diff(block)) + 1, len(block)]):
                bits = filled.setdefault(int(n), np.zeros(_BLOCK_BITS, bool))
                own, top = grams[start:end], levels[start:end]
                repeated = np.repeat(own, top)
                level = np.arange(len(repeated)) - np.repeat(np.cumsum(top) - top, top) + 1
                seeds = _seeds(repeated, level)
                for probe in range(PROBES):
                    bits[_position(seeds, probe)] = True
        for n, bits in filled.items():
            yield pa.record_batch({"block": [n], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    return build


def train(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Count all words and word pairs of the texts and prepare the model.

    Words are runs of anything but ASCII white space, with A-Z taken as a-z; each
    text is followed by an end, which counts as a word.  Null counts as empty.
    """
    texts = docs.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    counts = texts.mapInArrow(_count_grams, "gram bigint, n int").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = stored(counts, "grams")
    word = F.col("gram").bitwiseAND(F.lit(1)) == 0
    level = F.floor(F.log(GROWTH, F.col("n"))) + 1
    sums = grams.agg(
        F.sum(F.when(word, F.col("n"))), F.count_if(word), F.count_if(word & (F.col("n") == 1)), F.sum(level)
    ).first()
    totals = Totals(*(int(v or 0) for v in sums[:3]))
    filter_bits = BITS_PER_ENTRY * int(sums[3] or 0)
    parts = max(1, math.ceil((filter_bits / 8 + 12 * totals.distinct) / PART_BYTES))
    blocks = max(1, math.ceil(filter_bits / parts / _BLOCK_BITS))

    def load(part: int) -> ModelPart:
        own = grams.where(F.shiftrightunsigned("gram", 1).bitwiseAND(F.lit(_PART_BITS)) % parts == part)
        block = F.pmod(F.shiftrightunsigned("gram", 32), F.lit(blocks))
        rows = (
            own.select(block.alias("block"), "gram", "n").repartition("block")
            .mapInArrow(_build_blocks(blocks), "block bigint, bits binary").toArrow()
        )
        bits = np.zeros((blocks, _BLOCK_BITS // 8), np.uint8)
        for n, row in zip(rows.column("block").to_pylist(), rows.column("bits")):
            bits[n] = np.frombuffer(row.as_buffer(), np.uint8)
        words = own.where(word).select("gram", F.col("n").cast("int" if totals.tokens < 1 << 31 else "bigint").alias("n")).toArrow()
        hashes = words.column("gram").to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        return ModelPart(part, parts, bits, hashes[order], words.column("n").to_numpy()[order])

    return LanguageModel(totals, parts, load)


def _log_probabilities(totals: Totals, exact: np.ndarray, word: np.ndarray, pair: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per token, log10 of the base estimate and of the model's.

    Base: exact counts plus 0.1.  Model: the counts read from the filter.  The chance
    that a training word was new is left for words never seen, which are taken to be as
    many as those seen; behind one of them, the single word decides alone.
    """
    base = np.log10((exact + 0.1) / (totals.tokens + 0.1 * (totals.distinct + 1)))
    new = (totals.seen_once + 1) / (totals.tokens + 2)
    single = np.where(word > 0, _LEVEL_COUNTS[word] / max(1, totals.tokens) * (1 - new), new / (totals.distinct + 1))
    after = np.minimum(1.0, _LEVEL_COUNTS[pair] / np.maximum(1.0, _LEVEL_COUNTS[before]))
    weight = np.where(before > 0, PAIR_WEIGHT, 0.0)
    return base, np.log10(np.minimum(1.0, (1 - weight) * single + weight * after))


def _reader(shared, totals: Totals, last: bool) -> Callable:
    """Batches of (row, text[, counts so far]) with this part's counts added, or scores after the last."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: ModelPart = shared.value
        words = WordReader(part)
        for batch in slices(batches):
            earlier = batch.column("counts") if "counts" in batch.schema.names else None
            out: list = []
            for first, tokens, bounds in _tokens(batch.column("text")):
                distinct, where = np.unique(tokens, return_inverse=True)
                exact, word = (values[where] for values in words.read(distinct))
                pairs, place = np.unique(_pairs(tokens), return_inverse=True)
                pair = part.levels(pairs)[place]
                table = np.rec.fromarrays([exact, word, pair], dtype=[("exact", "<i8"), ("word", "u1"), ("pair", "u1")])
                if earlier is not None:
                    known = np.frombuffer(b"".join(r.as_py() for r in earlier[first : first + len(bounds) - 1]), table.dtype)
                    table = np.rec.fromarrays([table[n] + known[n] for n in table.dtype.names], dtype=table.dtype)
                if not last:
                    out += [table[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                    continue
                end = table.word[-1] if len(table) else 0
                before = np.concatenate(([end], table.word[:-1])).astype(np.uint8)
                scores = _log_probabilities(totals, table.exact, table.word, table.pair, before)
                base, model = (np.add.reduceat(s, bounds[:-1]) for s in scores)
                known = np.add.reduceat((table.exact > 0).astype(np.int64), bounds[:-1])
                out += zip(np.diff(bounds).tolist(), known.tolist(), base.tolist(), model.tolist())
            columns = {"row": batch.column("row")}
            if last:
                names = ("n_tokens", "n_known", "base_score", "score")
                types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
                values = zip(*out) if out else [()] * 4
                columns |= {n: pa.array(v, t) for n, v, t in zip(names, values, types)}
            else:
                columns |= {"text": batch.column("text"), "counts": pa.array(out, pa.binary())}
            yield pa.record_batch(columns)

    return read


def score(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score every whole text; higher means more like the training texts.

    Returns the columns of ``docs`` (or those in ``keep``), then ``n_tokens`` (words
    and the end), ``n_known`` (tokens seen in training), ``base_score`` (log10
    probability by exact word counts plus 0.1) and ``score`` (log10 probability by
    the model).  Existing columns of these names are replaced.  A null or empty
    text has its end as the only token.
    """
    added = ("n_tokens", "n_known", "base_score", "score")
    kept = [c for c in keep or docs.columns if c not in added]
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    current = docs.select(F.struct(*kept).alias("row"), text)
    row = current.schema["row"].dataType.simpleString()
    context = docs.sparkSession.sparkContext
    for part in range(model.parts):
        last = part == model.parts - 1
        read = _reader(context.broadcast(model.load(part)), model.totals, last)
        if last:
            scored = current.mapInArrow(read, f"row {row}, n_tokens bigint, n_known bigint, base_score double, score double")
            return scored.select("row.*", *added)
        current = stored(current.mapInArrow(read, f"row {row}, text string, counts binary"), "counts")
    raise ValueError("the model has no parts")
