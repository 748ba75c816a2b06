"""Ingest of landed trip archives and the fetch report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators.cleaning import DEFAULT_RULES, TripRules, box_ok, clean_trips, duration_ok, prepare_trips, required_ok
from velostar.plans import storage
from velostar.sources import tables
from velostar.sources.archives import archive_records, archive_status, scan_archives
from velostar.sources.fetches import load_report as _load_report
from velostar.sources.tables import TRIP_COLUMNS

ARCHIVE_TRIPS_SCHEMA = (
    "ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "start_station_name string, start_station_id string, end_station_name string, "
    "end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, "
    "member_casual string, duration_minutes double, path string"
)
ARCHIVE_TRIPS_COLUMNS = [c.strip().split(" ")[0] for c in ARCHIVE_TRIPS_SCHEMA.split(",")]


def ingest_trip_archives(spark: SparkSession, source_dir: str, work: str, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Unpack, clean and stage the rides of every landed archive.

    The staged rows are kept per archive path: each run replaces the rows of
    the archives it read and leaves others alone, so a rerun adds nothing.
    """
    archives = tables.ride_archives(spark, source_dir)
    paths = [r["path"] for r in archives.select("path").collect()]
    staged = clean_trips(archive_records(scan_archives(archives)), rules).select(*ARCHIVE_TRIPS_COLUMNS)
    root = f"{work}/staged_archive_trips"
    storage.replace_split_values(staged, root, "path", paths)
    return storage.read_split_table(spark, root, ARCHIVE_TRIPS_SCHEMA, paths).select(*ARCHIVE_TRIPS_COLUMNS)


def archive_ingest_report(spark: SparkSession, source_dir: str, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Per archive: readable, member read, records read and records kept (one pass)."""
    scanned = scan_archives(tables.ride_archives(spark, source_dir))
    typed = scanned.select(
        "path", "is_record", "readable", "member",
        *[F.col(c).try_cast("double").alias(c) if c in ("start_lat", "start_lng", "end_lat", "end_lng") else F.col(c)
          for c in TRIP_COLUMNS],
    )
    p = prepare_trips(typed)
    kept = F.col("is_record") & duration_ok(rules) & required_ok(rules) & box_ok(rules)
    return p.groupBy("path").agg(
        F.bool_or(F.col("readable") & ~F.col("is_record")).alias("readable"),
        F.max(F.when(~F.col("is_record"), F.col("member"))).alias("member"),
        F.count_if("is_record").cast("bigint").alias("raw_rows"),
        F.count_if(kept).cast("bigint").alias("staged_rows"),
    )


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of each requested archive url."""
    archives = tables.ride_archives(spark, source_dir)
    status = archive_status(scan_archives(archives, with_records=False)).filter("readable")
    readable = archives.select("path", "url").join(status.select("path"), "path", "left_semi")
    return _load_report(tables.fetch_attempts(spark, source_dir), readable)
