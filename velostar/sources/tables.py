"""The raw tables as they are landed.

Each raw table is one Parquet dataset ``<source_dir>/<name>.parquet``.  The
column lists below are what the jobs rely on; reading selects them explicitly
so that a wider landed table still works and Parquet only reads what is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 13 columns of a trip record as published in the monthly CSV files.
TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)
TRIP_DOUBLE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")

RAW_TABLES = {
    "ride_csv_rows": TRIP_COLUMNS + ("source_file",),
    "ride_archives": ("path", "url", "landed_at", "length", "content"),
    "fetch_attempts": ("attempt_id", "url", "attempt", "requested_at", "http_status", "error", "bytes"),
    "weather_docs": ("doc_id", "url", "fetched_at", "body"),
    "weather_polls": ("poll_id", "polled_at", "landed_at", "http_status", "body"),
    "station_capacity": ("change_id", "station_id", "effective_date", "docks"),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its known columns, in their documented order."""
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(*RAW_TABLES[name])


def ride_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ride_csv_rows")


def ride_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ride_archives")


def fetch_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fetch_attempts")


def weather_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "weather_docs")


def station_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "station_capacity")


def weather_polls(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "weather_polls")
