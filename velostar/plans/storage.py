"""Versioned Parquet tables published by pointer.

Every write goes to a fresh version folder; there are small
numbered pointer files, of which readers follow the newest, written after the
data is complete.  A job that stops midway therefore leaves at most an
unpublished folder behind, and readers keep seeing the previous version.  Nothing is deleted: old versions
stay until a retention job removes them.

Two shapes are used:

* a plain table: ``<table>/v=<version>/`` plus ``<table>/_CURRENT``;
* a table split by one column (the staged trips by source file):
  ``<table>/data/<version>/`` plus ``<table>/_MANIFEST``, a JSON map from each
  value to the folder holding its rows.  Replacing one value writes only that
  value's rows and a new manifest; its old rows stay in their folder, and readers
  leave them out.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.session import publish_text, published_text

POINTER = "_CURRENT"
MANIFEST = "_MANIFEST"
# Stands for null among the manifest's values.
NO_VALUE = "__null__"
# Rows in a file of a split table at most, so that many tasks can read back what one task wrote.
ROWS_PER_FILE = 100_000


def new_version() -> str:
    """Sortable, unique version name."""
    return time.strftime("%Y%m%d%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


# ---------------------------------------------------------------- plain tables


def write_version(df: DataFrame, table_root: str, version: str | None = None) -> str:
    """Write ``df`` as a new, not yet published version; return its folder."""
    folder = f"{table_root}/v={version or new_version()}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def publish(spark: SparkSession, table_root: str, folder: str, **info) -> None:
    """Point readers of ``table_root`` at ``folder``."""
    publish_text(spark, f"{table_root}/{POINTER}", json.dumps({"folder": folder, **info}))


def current_info(spark: SparkSession, table_root: str) -> dict | None:
    """The published pointer of a plain table (folder and extra info), or None."""
    text = published_text(spark, f"{table_root}/{POINTER}")
    return json.loads(text) if text else None


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The published version of a plain table."""
    info = current_info(spark, table_root)
    if info is None:
        raise FileNotFoundError(f"no published version of {table_root}")
    return spark.read.parquet(info["folder"])


def replace_table(df: DataFrame, table_root: str) -> DataFrame:
    """Write ``df`` as the new current version and return it read back."""
    spark = df.sparkSession
    folder = write_version(df, table_root)
    publish(spark, table_root, folder)
    return spark.read.parquet(folder)


def read_appended(spark: SparkSession, table_root: str) -> DataFrame | None:
    """All rows appended to a table so far, or None before the first."""
    info = current_info(spark, table_root)
    return spark.read.parquet(*info["folders"]) if info else None


def append_new(df: DataFrame, table_root: str, key: str) -> None:
    """Add the rows whose ``key`` the table does not hold yet.

    Only these are written; of the earlier rows, only the keys are read.  The pointer
    lists one folder per run that added rows.
    """
    spark = df.sparkSession
    existing = read_appended(spark, table_root)
    fresh = df if existing is None else df.join(existing.select(key), key, "left_anti")
    folder = write_version(fresh, table_root)
    if existing is None or not spark.read.parquet(folder).isEmpty():
        folders = (current_info(spark, table_root) or {}).get("folders", [])
        publish_text(spark, f"{table_root}/{POINTER}", json.dumps({"folders": [*folders, folder]}))


# ------------------------------------------------------ tables split by value


def _manifest(spark: SparkSession, table_root: str) -> dict:
    text = published_text(spark, f"{table_root}/{MANIFEST}")
    return json.loads(text) if text else {"parts": {}}


def _write_parts(df: DataFrame, table_root: str, by: str) -> dict[str, str]:
    """Write ``df`` to one new folder; return {value: folder} for its values of column ``by``.

    Rows are written as they come.  A folder per value (``partitionBy``) would have each
    task sort all its rows first, in memory that grows with them.
    """
    folder = f"{table_root}/data/{new_version()}"
    df.write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder)
    held = df.sparkSession.read.schema(df.schema).parquet(folder).select(by).distinct().collect()
    return {NO_VALUE if r[0] is None else r[0]: folder for r in held}


def replace_split_table(df: DataFrame, table_root: str, by: str, **info) -> None:
    """Replace the whole table: every value's rows come from ``df``.

    ``info`` (for example the fingerprint of the inputs) is kept in the manifest.
    """
    parts = _write_parts(df, table_root, by)
    manifest = {**info, "by": by, "parts": parts}
    publish_text(df.sparkSession, f"{table_root}/{MANIFEST}", json.dumps(manifest))


def replace_split_values(df: DataFrame, table_root: str, by: str, values: list[str], **info) -> None:
    """Replace only the rows of ``values``; rows of other values stay as they were.

    ``df`` must hold exactly the new rows of those values (possibly none).
    ``info`` updates the manifest's other entries.  Rerunning, or rerunning
    after a stop, publishes the same content.
    """
    spark = df.sparkSession
    manifest = _manifest(spark, table_root)
    written = _write_parts(df, table_root, by)
    replaced = written.keys() | set(values)
    parts = {k: v for k, v in manifest["parts"].items() if k not in replaced} | written
    # Folders in use that also hold rows replaced since.
    outdated = {v for k, v in manifest["parts"].items() if k in replaced} | set(manifest.get("outdated", []))
    updated = {**manifest, **info, "by": by, "parts": parts, "outdated": sorted(outdated & set(parts.values()))}
    publish_text(spark, f"{table_root}/{MANIFEST}", json.dumps(updated))


def split_table_exists(spark: SparkSession, table_root: str) -> bool:
    """Whether a table split by value has been published."""
    return published_text(spark, f"{table_root}/{MANIFEST}") is not None


def split_table_info(spark: SparkSession, table_root: str) -> dict | None:
    """The published manifest (with any ``info`` it was written with), or None."""
    text = published_text(spark, f"{table_root}/{MANIFEST}")
    return json.loads(text) if text else None


def read_split_table(spark: SparkSession, table_root: str, schema, values: list[str] | None = None) -> DataFrame:
    """Read the published rows, optionally of some values only.

    Folders wanted as a whole are read in one scan.  In the others a filter on the value,
    which reaches the Parquet scan, leaves out what was replaced or not asked for.
    """
    manifest = _manifest(spark, table_root)
    chosen = None if values is None else set(values)
    wanted: dict[str, list[str]] = {}
    for value, folder in sorted(manifest["parts"].items()):
        if chosen is None or value in chosen:
            wanted.setdefault(folder, []).append(value)
    if not wanted:
        return spark.createDataFrame([], schema)
    held, outdated = Counter(manifest["parts"].values()), manifest.get("outdated", [])
    whole = [f for f, found in wanted.items() if f not in outdated and len(found) == held[f]]
    scans = [spark.read.schema(schema).parquet(*whole)] if whole else []
    for folder in (f for f in wanted if f not in whole):
        value = F.col(manifest["by"])
        keep = value.isin(wanted[folder])
        if NO_VALUE in wanted[folder]:
            keep = keep | value.isNull()
        scans.append(spark.read.schema(schema).parquet(folder).filter(keep))
    return reduce(DataFrame.union, scans)
