"""Word scanning over whole Arrow batches, without a Python step per word.

The operators that read running text (near duplicates, language-model scores,
decontamination) need only an identity for each word, not the word itself.
``hashed_words`` computes a 64-bit hash per word straight from the UTF-8 bytes
of an Arrow column: a polynomial hash taken as the difference of two prefix
sums, so a batch costs a few passes over its bytes.

Two words with equal hashes count as equal.  With random 64-bit values per byte
that happens for about one pair in 2**60, far below anything a corpus holds.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that end a word: ASCII white space.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes that end a word: ASCII other than digits and letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Texts are scanned in groups of about so many bytes, to bound memory.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the base and of its inverse, modulo 2**64."""
    def row(base: int) -> np.ndarray:
        factors = np.full(n, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return row(_BASE), row(_BASE_INVERSE)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, for steps that need many times a text's own memory.

    A worker outlives its tasks.  So what earlier ones left, such as the model of a finished
    job, is collected first, and what Arrow keeps of freed memory is given back after each
    batch; both would add up to gigabytes on an executor.
    """
    gc.collect()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole texts of about ``block_bytes``.

    Yields the first row, the runs' bytes and the row boundaries within them; a
    null text has no bytes.  A single longer text forms a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, len(column))
        bounds = offsets[first : last + 1]
        yield first, data[bounds[0] : bounds[-1]], bounds - bounds[0]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; no word crosses a row boundary."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


class WordBlock(NamedTuple):
    """The words of some consecutive rows of a batch."""

    #: Number of the first row within the batch.
    first: int
    #: A hash per word, in order.
    hashes: np.ndarray
    #: Boundaries of each row's words (rows + 1 entries).
    rows: np.ndarray
    #: Start and end byte of each word within ``data``.
    starts: np.ndarray
    ends: np.ndarray
    #: The rows' UTF-8 bytes and each row's boundaries in them.
    data: np.ndarray
    bounds: np.ndarray


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash per span of bytes, worked out for about ``BLOCK_BYTES`` at a time."""
    hashes, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        own = data[origin : ends[last - 1]]
        # Only a single word can be longer than a block.
        powers, inverse = _powers(BLOCK_BYTES) if len(own) <= BLOCK_BYTES else _powers.__wrapped__(len(own))
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(_VALUES[own] * powers[: len(own)], out=sums[1:])
        begin, end = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
        first = last
    return hashes


def hashed_words(column: pa.Array, separators: np.ndarray) -> Iterator[WordBlock]:
    """Hash every word of a string column, A-Z taken as a-z, in blocks of whole rows."""
    for first, data, bounds in text_blocks(column):
        starts, ends = word_spans(data, bounds, separators)
        yield WordBlock(first, _hash_spans(data, starts, ends), np.searchsorted(starts, bounds), starts, ends, data, bounds)
