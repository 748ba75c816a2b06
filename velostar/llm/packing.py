"""Packing of training examples into fixed-length sequences, by vector bin packing.

An example takes up three things at once: tokens, a segment (an attention
boundary) and tokens that bear loss (for instruction data, the answers).  A
sequence has a limit for each.  An example goes to the open sequence whose free
room points most in the direction of the example's needs (largest dot product of
the two directions), so sequences run out of all three at about the same time.

Every task packs the rows it reads, with a bounded number of open sequences, so
nothing is shuffled.  Where examples may be cut, the rest of a task's open
sequences is dealt into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import Vocabulary, read_vocabulary
from .words import slices

#: Sequences that a task keeps open at a time.
OPEN_SEQUENCES = 64


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """Part of an example; ``ids`` has four bytes per token."""

    example: int
    start: int
    ids: bytes
    loss: bytes

    @property
    def needs(self) -> np.ndarray:
        return np.array([len(self.loss), 1, self.loss.count(1)], float)

    def cut(self, at: int) -> tuple["Piece", "Piece"]:
        """The first ``at`` tokens, and the rest."""
        return (self._replace(ids=self.ids[: 4 * at], loss=self.loss[:at]),
                self._replace(start=self.start + at, ids=self.ids[4 * at :], loss=self.loss[at:]))


class Packer:
    """Places pieces into open sequences and hands out those that are done."""

    def __init__(self, limits: Limits, cut: bool):
        self.limits, self.cut = np.array(limits, float), cut
        self.free = np.tile(self.limits, (OPEN_SEQUENCES, 1))
        self.open: list[list[Piece]] = [[] for _ in range(OPEN_SEQUENCES)]

    def _close(self, n: int) -> list[Piece]:
        done, self.open[n], self.free[n] = self.open[n], [], self.limits
        return done

    def _fits(self, piece: Piece, room: np.ndarray) -> int:
        """How many of the piece's first tokens fit into the room."""
        if room[1] < 1:
            return 0
        size = int(min(room[0], len(piece.loss)))
        if piece.loss.count(1, 0, size) <= room[2]:
            return size
        return int(np.flatnonzero(np.frombuffer(piece.loss, np.uint8))[int(room[2])])

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place one example; yields the sequences that this fills or closes."""
        needs = piece.needs
        while (needs > self.limits).any():
            head, piece = piece.cut(self._fits(piece, self.limits))
            yield [head]
            needs = piece.needs
        fits = (self.free >= needs).all(axis=1)
        if not fits.any():
            # The fullest sequence makes room; a cut example first fills it up.
            n = int(np.argmin(self.free[:, 0]))
            if self.cut and (at := self._fits(piece, self.free[n])):
                head, piece = piece.cut(at)
                self.open[n].append(head)
            yield self._close(n)
            needs = piece.needs
            fits = (self.free >= needs).all(axis=1)
        room = self.free / self.limits
        direction = room @ (needs / self.limits) / np.sqrt((room * room).sum(axis=1))
        # An empty sequence is begun only when no other has room.
        n = int(np.argmax((direction + 10 * (room[:, 1] < 1) + 1) * fits))
        self.open[n].append(piece)
        self.free[n] -= needs
        if not self.free[n, 0] or not self.free[n, 1]:
            yield self._close(n)

    def finish(self) -> Iterator[list[Piece]]:
        """Hand out what is still open."""
        rest = [self._close(n) for n in range(OPEN_SEQUENCES) if self.open[n]]
        if not self.cut:
            yield from rest
            return
        pieces = [p for sequence in rest for p in sequence][::-1]
        left = sum(len(p.loss) for p in pieces)
        while left:
            room = np.array(self.limits)
            room[0] = min(room[0], 1 << (left.bit_length() - 1))
            sequence = []
            while pieces and (at := min(self._fits(pieces[-1], room), len(pieces[-1].loss))):
                head, tail = pieces.pop().cut(at)
                if tail.loss:
                    pieces.append(tail)
                sequence.append(head)
                room -= head.needs
                left -= at
            yield sequence


PACKED = "start bigint, length bigint, ids binary, example_tokens bigint, sequence_id bigint, offset bigint"


def _pack_task(read: Callable[[pa.RecordBatch], Iterator[tuple[bytes, bytes]]], limits: Limits, cut: bool) -> Callable:
    """Batches whose first column names the examples to rows of packed pieces."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, cut)
        names: dict[int, tuple] = {}
        sequence, example, rows = TaskContext.get().partitionId() << 36, 0, []

        def write(sequences: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    name, total, left = names[p.example]
                    rows.append((name, p.start, len(p.loss), p.ids, total, sequence, offset))
                    offset += len(p.loss)
                    if left == len(p.loss):
                        del names[p.example]
                    else:
                        names[p.example] = (name, total, left - len(p.loss))
                sequence += 1

        def batch_of(schema: pa.Schema) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(schema)
            out = pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            rows.clear()
            return out

        schema = None
        for batch in slices(batches):
            schema = schema or pa.schema([
                ("id", batch.schema.field(0).type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                ("example_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
            ])
            for name, (ids, loss) in zip(batch.column(0).to_pylist(), read(batch)):
                names[example] = (name, len(loss), len(loss))
                write(packer.add(Piece(example, 0, ids, loss)))
                example += 1
                if len(rows) >= 1000:
                    yield batch_of(schema)
        write(packer.finish())
        if schema:
            yield batch_of(schema)

    return pack


def pack_examples(
    examples: DataFrame,
    id_column: str,
    text_column: str,
    prompt_column: str | None = None,
    limits: Limits = Limits(),
    cut: bool = False,
    end_id: int = 1,
    vocabulary: str | None = None,
) -> DataFrame:
    """Encode examples and pack them into sequences.

    An example is the token ids of its prompt, if there is a prompt column, then
    those of its text and ``end_id``.  Prompt tokens bear no loss.  Null counts as
    empty, so every example has at least its end.  Examples stay in one piece
    unless they exceed a whole sequence; with ``cut`` they may be cut anywhere,
    which leaves almost no padding.  ``vocabulary`` is the path of the vocabulary
    file, read where this function is called.

    Returns one row per piece: ``id``, ``start`` (the example's tokens before it),
    ``length``, ``ids`` (the token ids, four little-endian bytes each),
    ``example_tokens`` (of the whole example), ``sequence_id`` and ``offset``
    (the sequence's tokens before it).  Other columns are ignored.
    """
    shared = examples.sparkSession.sparkContext.broadcast(Vocabulary(read_vocabulary(vocabulary)))
    end = np.array([end_id], "<u4").tobytes()

    def read(batch: pa.RecordBatch) -> Iterator[tuple[bytes, bytes]]:
        encoder = shared.value.encoder
        for prompt, text in zip(batch.column(1), batch.column(2)):
            context = encoder.encode(prompt.as_py() or "")
            ids = encoder.encode(text.as_py() or "") + end
            yield context + ids, bytes(len(context) // 4) + b"\1" * (len(ids) // 4)

    prompt = F.col(prompt_column) if prompt_column else F.lit(None)
    rows = examples.select(
        F.col(id_column).alias("id"), prompt.cast("string").alias("prompt"), F.col(text_column).cast("string").alias("text")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_pack_task(read, limits, cut), f"id {id_type}, {PACKED}")
