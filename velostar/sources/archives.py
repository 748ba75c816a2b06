"""Landed monthly trip archives (ZIP files holding one CSV each).

A ZIP file cannot be split, so parallelism comes from the number of
archives: they are spread over tasks and each task unpacks its archives in a
Python worker (``mapInPandas``), streaming the CSV member in batches so no
archive is ever held as one frame.  Everything after unpacking (null tokens,
number parsing, cleaning) runs in the JVM.

For every archive the scan emits one status row (is it readable, which member
was read) followed by one row per CSV record, so a single pass feeds both the
staged rows and the per-archive report.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.sources.tables import TRIP_COLUMNS, TRIP_DOUBLE_COLUMNS

BATCH_ROWS = 50_000

# The functions below run in Python workers.  Pickling them by value ships
# their code with each task, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCAN_SCHEMA = (
    "path string, is_record boolean, readable boolean, member string, "
    + ", ".join(f"{c} string" for c in TRIP_COLUMNS)
)


def first_csv_member(zf: zipfile.ZipFile) -> str | None:
    """Name of the first member whose name ends in ``.csv``."""
    for info in zf.infolist():
        if info.filename.endswith(".csv"):
            return info.filename
    return None


def open_archive(content: bytes) -> tuple[zipfile.ZipFile, str] | None:
    """The open archive and its CSV member, or None when it has none or doesn't open.

    Only the archive's directory is read.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        member = first_csv_member(zf)
        if member is None:
            return None
        return zf, member
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, EOFError, ValueError, NotImplementedError):
        return None


def is_intact(zf: zipfile.ZipFile, member: str) -> bool:
    """Whether the member can be read to its end, so that it gives all its records or none."""
    try:
        with zf.open(member) as f:
            while f.read(1 << 20):
                pass
        return True
    except (zipfile.BadZipFile, zlib.error, RuntimeError, OSError, EOFError, ValueError, NotImplementedError):
        return False


def _bind(rows: list[list[str]], header: list[str], path: str, member: str) -> pd.DataFrame:
    """Records bound to the trip columns by header name; extra fields are ignored."""
    index = {name: i for i, name in enumerate(header)}
    picks = [index.get(c) for c in TRIP_COLUMNS]
    data = {c: [r[i] if i is not None and i < len(r) else None for r in rows] for c, i in zip(TRIP_COLUMNS, picks)}
    return _tag(pd.DataFrame(data, columns=list(TRIP_COLUMNS), dtype=object), path, member)


def _tag(out: pd.DataFrame, path: str, member: str) -> pd.DataFrame:
    out.insert(0, "member", member)
    out.insert(0, "readable", True)
    out.insert(0, "is_record", True)
    out.insert(0, "path", path)
    return out


def _clean_header(names) -> list[str]:
    return [str(c).strip().lstrip("\ufeff") for c in names]


def _records_by_csv_module(zf: zipfile.ZipFile, member: str, path: str, skip: int) -> Iterator[pd.DataFrame]:
    """The member's records from the ``skip``-th on, read by the standard library."""
    with zf.open(member) as raw:
        reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline=""))
        header = _clean_header(next(reader, []))
        batch: list[list[str]] = []
        seen = 0
        for rec in reader:
            if not rec:
                continue
            seen += 1
            if seen <= skip:
                continue
            batch.append(rec)
            if len(batch) >= BATCH_ROWS:
                yield _bind(batch, header, path, member)
                batch = []
        if batch:
            yield _bind(batch, header, path, member)


def _records(zf: zipfile.ZipFile, member: str, path: str) -> Iterator[pd.DataFrame]:
    """The member's records as text, bound to trip columns by header name.

    pandas' C parser reads the stream in batches of ``BATCH_ROWS`` records
    (quoted fields may hold commas, quotes and line breaks); every value is
    kept as text and missing columns become null.  A line the C parser
    rejects (more fields than the header) hands the rest of the member to
    the standard library's reader, starting at the first record not yet
    emitted, so no record is lost or repeated.
    """
    emitted = 0
    with zf.open(member) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="")
        try:
            chunks = pd.read_csv(text, dtype=str, keep_default_na=False, na_filter=False, index_col=False, chunksize=BATCH_ROWS)
            for chunk in chunks:
                chunk.columns = _clean_header(chunk.columns)
                out = pd.DataFrame(
                    {c: chunk[c].astype(object).where(chunk[c].notna(), None) if c in chunk.columns else None
                     for c in TRIP_COLUMNS},
                    index=chunk.index,
                )
                emitted += len(out)
                yield _tag(out, path, member)
            return
        except pd.errors.EmptyDataError:
            return
        except pd.errors.ParserError:
            pass
    yield from _records_by_csv_module(zf, member, path, emitted)


def _status(path: str, readable: bool, member: str | None) -> pd.DataFrame:
    row = {"path": path, "is_record": False, "readable": readable, "member": member}
    row.update({c: None for c in TRIP_COLUMNS})
    return pd.DataFrame([row])


def _scanner(with_records: bool):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                opened = open_archive(bytes(content))
                if opened is None:
                    yield _status(path, False, None)
                    continue
                zf, member = opened
                yield _status(path, True, member)
                if with_records and is_intact(zf, member):
                    yield from _records(zf, member, path)

    return scan


def scan_archives(archives: DataFrame, with_records: bool = True) -> DataFrame:
    """Status rows and (optionally) text records of every archive.

    To read records, archives are dealt round-robin over as many tasks as there are
    archives, so each task unpacks exactly one.  A look at their directories alone
    happens where they are read, without moving them.
    """
    landed = archives.select("path", "content")
    if with_records:
        landed = landed.repartition(max(1, archives.select("path").count()))
    return landed.mapInPandas(_scanner(with_records), SCAN_SCHEMA)


def archive_records(scanned: DataFrame) -> DataFrame:
    """CSV records with coordinates as doubles (null when not a number)."""
    cols = []
    for c in TRIP_COLUMNS:
        if c in TRIP_DOUBLE_COLUMNS:
            cols.append(F.col(c).try_cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return scanned.filter("is_record").select(*cols, "path")


def archive_status(scanned: DataFrame) -> DataFrame:
    """One row per archive: path, readable and the member read."""
    return scanned.filter(~F.col("is_record")).select("path", "readable", "member")
