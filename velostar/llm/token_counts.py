"""Exact token counts at every prefix of a text, for a byte-level BPE vocabulary.

How many tokens the first n characters have answers where to cut a text for a given
budget, without encoding it again.  The counts follow from one another: the encoding
of a prefix is that of a shorter prefix and one more token, and of all tokens that end
there only one agrees with the token before it.  So one pass over a text gives the
count at every position, where encoding every prefix would take quadratic time.

The vocabulary encodes a text piece by piece, mostly words with the blank before them.
Pieces repeat, and each worker keeps the counts of those it met first.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cached_property
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .encoding import LATIN_END, byte_letters, latin

VOCABULARY_FILE = "byte_bpe_50k.json"

#: Pieces and token pairs kept per worker (together about 70 MB), and the longest piece kept.
KEPT_PIECES, KEPT_PAIRS, KEPT_LENGTH = 200_000, 200_000, 40

#: The vocabulary's splitting, in a form that is exact, and fast, for texts in Latin letters.
_PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[{0}]+| ?[{1}]+| ?[^\s{0}{1}]+|\s+(?!\S)|\s+".format(latin("L"), latin("N")))
#: Other letters, and what Python takes for white space and the vocabulary does not.
_NOT_LATIN = re.compile(f"[^\x00-{chr(LATIN_END - 1)}]|[\x1c-\x1f]")
#: Endings that form one piece when whole, but two when cut behind their first letter.
_ENDINGS = ("'re", "'ve", "'ll")
#: White space whose last character belongs to what follows.
_SPACES = re.compile(r"[^\S\x1c-\x1f]{2,}(?=[\S\x1c-\x1f])")


class PrefixCounter(dict):
    """Maps pieces to how much each of their characters adds to the token count, one signed byte each."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokens = ahocorasick.Automaton()
        for token in self.tokenizer.get_vocab(with_added_tokens=False):
            self.tokens.add_word(token, (token, len(token)))
        self.tokens.make_automaton()
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.letters = {byte: chr(letter) for byte, letter in byte_letters().items()}
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        """Whether the vocabulary encodes the two tokens' joint text as just these two."""
        known = tuple(t.value for t in self.tokenizer.model.tokenize("".join(pair))) == pair
        if len(self.neighbours) < KEPT_PAIRS:
            self.neighbours[pair] = known
        return known

    def _counts(self, piece: str) -> array:
        """Token counts after every byte of a piece; the first is 0."""
        if piece.isascii() and piece.isprintable():
            letters = piece.replace(" ", self.letters[32])  # most pieces; the others' way is slower
        else:
            letters = piece.encode().decode("latin-1").translate(self.letters)
        counts, last, known = array("i", bytes(4 * len(letters) + 4)), [""] * (len(letters) + 1), self.neighbours.get
        for end, (token, length) in self.tokens.iter(letters):
            end += 1
            if last[end]:
                continue
            start = end - length
            if start:
                pair = last[start], token
                follows = known(pair)
                if not (self._may_follow(pair) if follows is None else follows):
                    continue
            last[end], counts[end] = token, counts[start] + 1
        return counts

    def __missing__(self, piece: str) -> bytes:
        counts = self._counts(piece)
        if piece in _ENDINGS:
            counts[2] = 2
        if not piece.isascii():
            counts = array("i", [0, *(counts[n] for n in accumulate(len(c.encode()) for c in piece))])
        steps = array("b", map(sub, counts[1:], counts)).tobytes()
        if len(self) < KEPT_PIECES and len(piece) <= KEPT_LENGTH:
            self[piece] = steps
        return steps

    def _total(self, piece: str) -> int:
        return sum(array("b", self[piece]))

    def _ordinary(self, text: str) -> array:
        """Steps of a text in which special tokens' strings count as ordinary text."""
        if _NOT_LATIN.search(text):
            pieces = [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        else:
            pieces = _PIECE.findall(text)
        steps = array("b", b"".join(map(self.__getitem__, pieces)))
        for spaces in _SPACES.finditer(text):
            # A prefix that ends here has all of the white space in one piece.
            run, end = spaces.group(), spaces.end()
            excess = self._total(run) - self._total(run[:-1]) - self._total(run[-1])
            steps[end - 1] += excess
            steps[end] -= excess
        return steps

    def steps(self, text: str) -> bytes:
        """How much each character of a text adds to its token count."""
        out, start = array("b"), 0
        for special in self.special.finditer(text):
            # Until its last character a special token is ordinary text behind what precedes it.
            before = self._ordinary(text[start : special.end() - 1])
            out += before
            out.append(1 - sum(before[special.start() - start :]))
            start = special.end()
        return (out + self._ordinary(text[start:])).tobytes()


class Vocabulary:
    """A vocabulary's JSON text; as a broadcast value it keeps one counter for all tasks of a job on a worker."""

    def __init__(self, text: str):
        self.text = text

    def __getstate__(self) -> dict:
        return {"text": self.text}

    @cached_property
    def counter(self) -> PrefixCounter:
        return PrefixCounter(self.text)


def count_tokens(
    docs: DataFrame, text_column: str = "text", keep: list[str] | None = None, vocabulary: str | None = None
) -> DataFrame:
    """Count the tokens of every whole text and of each of its prefixes.

    Returns the columns of ``docs`` (or those in ``keep``), then ``n_tokens`` and
    ``token_steps``: one signed byte per character, by which the count grows there.
    Existing columns of these names are replaced.  ``tokens_before`` and
    ``longest_prefix`` read the steps.  Counts are those of the vocabulary's library,
    without added begin or end.  A null text counts as empty, which has no tokens.
    ``vocabulary`` is the path of its file, read where this function is called, by
    default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(f.read()))

    def count(texts: pa.Array) -> pa.Array:
        steps = [shared.value.counter.steps(t.as_py() or "") for t in texts]
        totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(steps, pa.binary())], ["n_tokens", "token_steps"])

    counted = F.arrow_udf(count, "n_tokens: bigint, token_steps: binary")(F.col(text_column).cast("string"))
    kept = [c for c in keep or docs.columns if c not in ("n_tokens", "token_steps")]
    return docs.select(F.struct(*kept).alias("row"), counted.alias("counted")).select("row.*", "counted.*")


def _counts(steps: pa.Scalar) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps.as_py() or b"", np.int8), dtype=np.int64)


def _tokens_before(steps: pa.Array, characters: pa.Array) -> pa.Array:
    out = []
    for own, n in zip(steps, characters.to_pylist()):
        out.append(None if n is None or not own.is_valid else int(_counts(own)[:n][-1:].sum()) if n > 0 else 0)
    return pa.array(out, pa.int64())


def _longest_prefix(steps: pa.Array, budgets: pa.Array) -> pa.Array:
    out = []
    for own, budget in zip(steps, budgets.to_pylist()):
        fitting = np.flatnonzero(_counts(own) <= budget) if budget is not None and own.is_valid else None
        out.append(None if fitting is None else int(fitting[-1]) + 1 if len(fitting) else 0)
    return pa.array(out, pa.int64())


def tokens_before(token_steps: Column | str, characters: Column) -> Column:
    """How many tokens a text's first characters have (all of them, if there are fewer)."""
    return F.arrow_udf(_tokens_before, "bigint")(token_steps, characters.cast("bigint"))


def longest_prefix(token_steps: Column | str, budget: Column) -> Column:
    """The most characters from a text's start that encode to at most ``budget`` tokens."""
    return F.arrow_udf(_longest_prefix, "bigint")(token_steps, budget.cast("bigint"))
