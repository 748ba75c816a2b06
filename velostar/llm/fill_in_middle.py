"""Texts rearranged so that a model learns to fill gaps: prefix, suffix, then middle.

Cuts fall between lines.  Where the lines of a text end is kept in a learned index:
straight lines, fitted to the boundaries' offsets, predict every offset to within
``ERROR`` code points, and one stored byte per boundary corrects the prediction
exactly.  Python only fits the index; cutting and joining are SQL expressions, so an
index can be stored and used for any number of other cuts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.  No end of one is the start of another.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Furthest that a fitted line may miss an offset; a residual then fits one signed byte.
ERROR = 126

LINE_INDEX = "struct<segments: array<struct<rank: int, offset: bigint, slope: double>>, residuals: array<tinyint>>"


def line_offsets(utf8: np.ndarray) -> np.ndarray:
    """Code points before each boundary: 0, then the end of every line.

    A line ends behind its line feed; the last one may have none.
    """
    starts = np.concatenate(([0], np.flatnonzero(utf8 == 10) + 1))
    starts = starts[starts < len(utf8)]
    if not len(starts):
        return np.zeros(1, np.int64)
    lengths = np.add.reduceat((utf8 & 0xC0) != 0x80, starts, dtype=np.int64)
    return np.concatenate(([0], np.cumsum(lengths)))


def fit_segments(offsets: np.ndarray, error: int = ERROR) -> tuple[list[tuple[int, int, float]], np.ndarray]:
    """Fit straight lines to the points (rank, offset), each as long as none is missed by more than ``error``.

    Returns (first rank, its offset, slope) per line and, per point, its offset less
    the prediction ``first offset + floor(slope * (rank - first rank))``.
    """
    segments, residuals = [], np.zeros(len(offsets), np.int64)
    first = 0
    while first < len(offsets):
        reach = 64
        while True:
            rise = offsets[first + 1 : first + 1 + reach] - offsets[first]
            run = np.arange(1, len(rise) + 1)
            lowest = np.maximum.accumulate((rise - error) / run)
            highest = np.minimum.accumulate((rise + error) / run)
            fitting = int(np.count_nonzero(lowest <= highest))
            if fitting < reach:
                break
            reach *= 8
        slope = float(lowest[fitting - 1] + highest[fitting - 1]) / 2 if fitting else 0.0
        end = first + fitting + 1
        residuals[first:end] = offsets[first:end] - offsets[first] - np.floor(slope * np.arange(fitting + 1)).astype(np.int64)
        segments.append((first, int(offsets[first]), slope))
        first = end
    return segments, residuals


def _fit_texts(texts: pa.Array) -> pa.Array:
    """The line index of each text; a null text is indexed as an empty one."""
    segments, residuals = [], []
    for text in texts.cast(pa.large_binary()):
        data = np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)
        fitted, rest = fit_segments(line_offsets(data))
        segments.append(fitted)
        residuals.append(rest.astype(np.int8))
    ends = np.cumsum([0, *map(len, segments)], dtype=np.int32)
    columns = zip(*[s for fitted in segments for s in fitted]) if segments else ((), (), ())
    lines = pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.float64()))], ["rank", "offset", "slope"]
    )
    rests = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, residuals)], dtype=np.int32), np.concatenate([np.zeros(0, np.int8), *residuals])
    )
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, lines), rests], ["segments", "residuals"])


def line_index(text: Column | str) -> Column:
    """The index of a text's line boundaries, of type ``LINE_INDEX``."""
    return F.arrow_udf(_fit_texts, LINE_INDEX)(text)


def line_count(index: Column) -> Column:
    """How many lines an indexed text has; 0 for an empty one."""
    return F.size(index["residuals"]).cast("bigint") - 1


def boundary(index: Column, rank: Column) -> Column:
    """Code points in the first ``rank`` lines: the prediction, put right by its residual."""
    segment = F.element_at(F.filter(index["segments"], lambda s: s["rank"] <= rank), -1)
    predict = F.transform(F.array(segment), lambda s: s["offset"] + F.floor(s["slope"] * (rank - s["rank"])))
    return F.get(predict, F.lit(0)) + F.get(index["residuals"], rank)


def _draw(digest: Column, number: int) -> Column:
    """One of the eight 32-bit numbers of a hex digest."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    keep: list[str] | None = None,
) -> DataFrame:
    """Cut every text at two line boundaries and put its middle last.

    The seed and the row's id alone decide about the cuts and the form, so rows with
    equal ids are cut alike and a null id acts as an empty one.  Of the texts,
    ``percent`` in a hundred are rearranged, ``suffix_first_percent`` of these with
    the suffix in front.  Empty texts and those that contain a mark stay as they are;
    null counts as empty.

    Returns the columns of ``docs`` (or those in ``keep``), then ``lines``, ``form`` (``plain``, ``psm`` or ``spm``, named after the order of the
    parts), ``prefix_chars`` and ``middle_chars`` (null for plain texts) and ``output``.
    Existing columns of these names are replaced.
    """
    own = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    seeded = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    added = ("lines", "form", "prefix_chars", "middle_chars", "output")
    kept = [c for c in keep or docs.columns if c not in added]
    row, text, index, digest = F.struct(*kept).alias("row"), F.col("text"), F.col("index"), F.col("digest")
    indexed = docs.select(row, own.alias("text"), F.sha2(seeded, 256).alias("digest")).withColumn("index", line_index("text"))

    draws = [_draw(digest, n) % (line_count(index) + 1) for n in (0, 1)]
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(text, F.lit(mark))
    form = (
        F.when((text == "") | marked | (_draw(digest, 2) % 100 >= percent), "plain")
        .when(_draw(digest, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    drawn = indexed.select(
        "row", "text", "index", form.alias("form"), F.least(*draws).cast("int").alias("first"), F.greatest(*draws).cast("int").alias("second")
    )
    cut = drawn.select(
        "row", "text", "form", line_count(index).alias("lines"), *(boundary(index, F.col(c)).alias(c) for c in ("first", "second"))
    )
    first, second = F.col("first").cast("int"), F.col("second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.length(text)))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    )
    rearranged = F.col("form") != "plain"
    return cut.select(
        "row.*", "lines", "form", F.when(rearranged, F.col("first")).alias("prefix_chars"),
        F.when(rearranged, F.col("second") - F.col("first")).alias("middle_chars"), output.alias("output"),
    )


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an output was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # Behind the empty part before the first mark stand prefix and suffix, in either order, and the middle.
    parts = F.array(F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1))
    prefix = F.when(form == "psm", 1).otherwise(2)
    joined = F.transform(parts, lambda p: F.concat(F.get(p, prefix), F.get(p, F.lit(3)), F.get(p, 3 - prefix)))
    return F.when(form == "plain", output).otherwise(F.get(joined, F.lit(0)))
