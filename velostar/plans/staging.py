"""Staging jobs: raw trip rows and weather documents into staged tables.

Staged tables live below ``<work>/``:

* ``staged_trips``: cleaned trips, split by ``source_file`` so one monthly
  file can be reloaded alone; its manifest records what each raw file held, so
  only changed files are read and staged again;
* ``staged_weather``: one row per date;
* ``trial_trips``: the trial load of a sample;
* ``current_weather`` and ``weather_quarantine``: parsed polls.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators.cleaning import DEFAULT_RULES, STAGED_TRIPS_SQL, TripRules, clean_trips
from velostar.plans import storage
from velostar.session import input_files
from velostar.sources import tables
from velostar.sources.weather import (
    current_observations,
    parse_polls,
    quarantined_polls,
    stage_daily_weather,
)

STAGED_TRIPS_SCHEMA = (
    "ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "start_station_name string, start_station_id string, end_station_name string, "
    "end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, "
    "member_casual string, source_file string, duration_minutes double"
)
STAGED_TRIPS_COLUMNS = [c.strip().split(" ")[0] for c in STAGED_TRIPS_SCHEMA.split(",")]

STAGED_WEATHER_SCHEMA = (
    "date_key string, temp_max_celsius double, temp_min_celsius double, precipitation_mm double"
)


def staged_trips_view(spark: SparkSession, source_dir: str, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Staged trips computed from the raw rows (lazy; nothing is written)."""
    return clean_trips(tables.ride_rows(spark, source_dir), rules)


def staged_weather_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged daily weather computed from the documents (lazy; nothing is written)."""
    return stage_daily_weather(tables.weather_docs(spark, source_dir))


class RawFiles:
    """What the raw trip files hold: per file its stamp, and per source file in it a digest of the rows.

    The record is kept in the staged table's manifest.  Comparing it with the files now
    present tells which source files changed, and which raw files hold their rows.
    """

    def __init__(self, known: dict[str, dict] | None = None):
        self.known = known or {}

    def changed(self, present: dict[str, str]) -> list[str]:
        """Files that are new or no longer as recorded."""
        return [f for f, stamp in present.items() if self.known.get(f, {}).get("stamp") != stamp]

    def is_current(self, present: dict[str, str]) -> bool:
        return self.known.keys() == present.keys() and not self.changed(present)

    def digests(self) -> dict[str, tuple[int, int]]:
        """Per source file: its rows and the sum of their hashes, over all raw files."""
        totals: dict[str, tuple[int, int]] = {}
        for entry in self.known.values():
            for source_file, (n, h) in entry["rows"].items():
                before = totals.get(source_file, (0, 0))
                totals[source_file] = (before[0] + n, before[1] + h)
        return totals

    def updated(self, present: dict[str, str], raw: DataFrame | None) -> RawFiles:
        """The record after reading ``raw``, the rows of all changed files."""
        fresh = source_file_digests(raw) if raw is not None else {}
        again = set(self.changed(present))
        return RawFiles({
            f: {"stamp": stamp, "rows": fresh.get(f, {})} if f in again else self.known[f] for f, stamp in present.items()
        })

    def with_source_file(self, source_file: str, raw: DataFrame) -> RawFiles:
        """The record after reading ``raw``, all rows of one source file; other changes stay to be found."""
        fresh = source_file_digests(raw)
        merged = {}
        for f in self.known.keys() | fresh.keys():
            entry = self.known.get(f, {"stamp": None, "rows": {}})
            rows = {name: digest for name, digest in entry["rows"].items() if name != source_file}
            merged[f] = {"stamp": entry["stamp"], "rows": rows | fresh.get(f, {})}
        return RawFiles(merged)


def source_file_digests(raw: DataFrame) -> dict[str, dict[str, tuple[int, int]]]:
    """Per raw file and source file: row count and an order-independent sum of row hashes.

    ``raw`` is read straight from the files.  One aggregation pass with map-side partial
    sums; only one row per pair reaches the driver.  Repeated rows change the digest, as
    they should.
    """
    # The hash skips nulls, so where they stand is hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in raw.columns])
    row_hash = F.xxhash64(*[F.col(c) for c in raw.columns], nulls).cast("decimal(38,0)")
    digests = raw.groupBy(F.col("_metadata.file_path").alias("file"), "source_file").agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h"))
    found: dict[str, dict[str, tuple[int, int]]] = {}
    for r in digests.collect():
        found.setdefault(unquote(r["file"]), {})[r["source_file"]] = (r["n"], int(r["h"]))
    return found


def _ride_files(spark: SparkSession, source_dir: str) -> dict[str, str]:
    return input_files(spark, tables.table_path(source_dir, "ride_csv_rows"))


def _rides_in(spark: SparkSession, source_dir: str, files: list[str]) -> DataFrame:
    """The raw rows of some of the table's files."""
    schema = tables.ride_rows(spark, source_dir).schema
    return spark.read.schema(schema).parquet(*files)


def stage_trips(spark: SparkSession, source_dir: str, work: str, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Clean every raw trip row and replace the staged trips table; return it.

    The manifest records what each raw file held, so later jobs can tell whether the
    staged rows are current and read and restage only what changed.
    """
    root = f"{work}/staged_trips"
    present = _ride_files(spark, source_dir)
    record = RawFiles().updated(present, tables.ride_rows(spark, source_dir))
    storage.replace_split_table(staged_trips_view(spark, source_dir, rules), root, "source_file", raw_files=record.known)
    return read_staged_trips(spark, work)


def current_staged_trips(
    spark: SparkSession, source_dir: str, work: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """The staged trips table, brought up to date with the raw files first.

    Unchanged raw files (same length and modification time) are not read.  The others are
    digested, which tells the source files whose rows changed, and only the raw files that
    hold rows of these are cleaned again.  So a new month that arrives in files of its own
    costs one month of reading and staging.  Source files that disappeared are dropped.
    """
    root = f"{work}/staged_trips"
    info = storage.split_table_info(spark, root)
    if info is None or "raw_files" not in info:
        return stage_trips(spark, source_dir, work, rules)
    record, present = RawFiles(info["raw_files"]), _ride_files(spark, source_dir)
    if record.is_current(present):
        return read_staged_trips(spark, work)
    again = record.changed(present)
    updated = record.updated(present, _rides_in(spark, source_dir, again) if again else None)
    old, new = record.digests(), updated.digests()
    changed = sorted(f for f, digest in new.items() if old.get(f) != digest)
    removed = sorted(f for f in old if f not in new)
    if changed:
        holders = sorted(f for f, entry in updated.known.items() if entry["rows"].keys() & set(changed))
        fresh = clean_trips(_rides_in(spark, source_dir, holders).filter(F.col("source_file").isin(changed)), rules)
    else:
        fresh = spark.createDataFrame([], STAGED_TRIPS_SCHEMA)
    storage.replace_split_values(fresh, root, "source_file", changed + removed, raw_files=updated.known)
    return read_staged_trips(spark, work)


def read_staged_trips(spark: SparkSession, work: str, source_files: list[str] | None = None) -> DataFrame:
    """The published staged trips, optionally of some source files only."""
    root = f"{work}/staged_trips"
    return storage.read_split_table(spark, root, STAGED_TRIPS_SCHEMA, source_files).select(*STAGED_TRIPS_COLUMNS)


def reload_trip_month(
    spark: SparkSession,
    source_dir: str,
    work: str,
    source_file: str = "JC-202307-bikeshare-tripdata.csv",
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Replace the staged rows of one source file and return them.

    Only that file's raw rows are read (the filter reaches the Parquet scan)
    and only its staged rows are written, to a new folder; the manifest swap makes the
    replacement atomic, so a rerun or a restart after a stop leaves the same
    staged table as a single run.  A missing staged table is built first.
    """
    root = f"{work}/staged_trips"
    if not storage.split_table_exists(spark, root):
        stage_trips(spark, source_dir, work, rules)
    raw = tables.ride_rows(spark, source_dir).filter(F.col("source_file") == F.lit(source_file))
    record = RawFiles((storage.split_table_info(spark, root) or {}).get("raw_files")).with_source_file(source_file, raw)
    storage.replace_split_values(clean_trips(raw, rules), root, "source_file", [source_file], raw_files=record.known)
    return read_staged_trips(spark, work, [source_file])


def stage_weather(spark: SparkSession, source_dir: str, work: str) -> DataFrame:
    """Parse the daily documents and replace the staged weather table; return it."""
    return storage.replace_table(staged_weather_view(spark, source_dir), f"{work}/staged_weather")


def sample_rows(
    spark: SparkSession,
    source_dir: str,
    source_file: str = "JC-202307-bikeshare-tripdata.csv",
    n: int = 10_000,
) -> DataFrame:
    """The first ``n`` raw rows of one file, by start text, ride id, end text.

    The file filter is pushed into the Parquet scan and the ordered limit runs
    as a distributed top-k (each task keeps at most ``n`` rows).
    """
    raw = tables.ride_rows(spark, source_dir).filter(F.col("source_file") == F.lit(source_file))
    order = [F.col(c).asc_nulls_first() for c in ("started_at", "ride_id", "ended_at")]
    return raw.orderBy(*order).limit(n)


def trial_load(
    spark: SparkSession,
    source_dir: str,
    work: str,
    source_file: str = "JC-202307-bikeshare-tripdata.csv",
    n: int = 10_000,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean the trial sample and replace the trial staging table with it."""
    cleaned = clean_trips(sample_rows(spark, source_dir, source_file, n), rules)
    return storage.replace_table(cleaned, f"{work}/trial_trips")


def parse_current_weather(spark: SparkSession, source_dir: str, work: str) -> DataFrame:
    """Parse the polls; append new good observations and quarantine the rest.

    Appending is idempotent: only polls that are in neither table yet are written,
    so a rerun over the same polls adds nothing.  Returns
    one row per good poll of the input.
    """
    parsed = parse_polls(tables.weather_polls(spark, source_dir))
    observations = current_observations(tables.weather_polls(spark, source_dir))
    storage.append_new(observations, f"{work}/current_weather", "poll_id")
    storage.append_new(quarantined_polls(parsed).dropDuplicates(["poll_id"]), f"{work}/weather_quarantine", "poll_id")
    return observations


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

# The first 10,000 raw rows of the July 2023 file.
SAMPLE_ROWS_SQL = """
SELECT * FROM ride_csv_rows WHERE source_file = 'JC-202307-bikeshare-tripdata.csv'
ORDER BY started_at NULLS FIRST, ride_id NULLS FIRST, ended_at NULLS FIRST LIMIT 10000
"""

# The trial sample, cleaned.
TRIAL_LOAD_SQL = STAGED_TRIPS_SQL.replace("FROM ride_csv_rows", f"FROM ({SAMPLE_ROWS_SQL})")

# The staged rows of the July 2023 file.
RELOADED_MONTH_SQL = (
    f"SELECT * FROM ({STAGED_TRIPS_SQL}) WHERE source_file = 'JC-202307-bikeshare-tripdata.csv'"
)
