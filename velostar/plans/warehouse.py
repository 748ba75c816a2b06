"""Building and publishing the star schema.

``refresh_warehouse`` brings the staged trips up to date (restaging only
source files whose rows changed) and restages weather, writes the five
dimensions into a new version folder, reads them back, builds the fact against
exactly those dimensions, validates every key and only then publishes the
version.  On any failure the previously published warehouse stays current.

Writing the dimensions before the fact matters for scale as well: the fact
build then broadcasts small, materialised tables instead of re-running the
dimension plans (each a scan of all staged trips) inside its own plan.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators import dimensions as D
from velostar.operators.facts import fact_trips
from velostar.operators.keys import key_report
from velostar.plans import storage
from velostar.plans.ingest import archive_ingest_report, ingest_trip_archives
from velostar.plans.staging import STAGED_TRIPS_COLUMNS, current_staged_trips, stage_weather
from velostar.session import input_fingerprint
from velostar.sources import tables as raw_tables


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key violations and row counts of the built tables, in one job."""
    return key_report(tables)


DIMENSIONS = ("dim_station", "dim_date", "dim_bike", "dim_user_type", "dim_weather")
TABLES = DIMENSIONS + ("fact_trips",)


class KeyViolation(RuntimeError):
    """A warehouse key is null or repeated; the version is not published."""


def build_dimensions(trips: DataFrame, weather: DataFrame, materialize=None) -> dict[str, DataFrame]:
    """The five dimension builders; each returns its dimension's plan when called."""
    return {
        "dim_station": lambda: D.dim_station(trips, materialize),
        "dim_date": lambda: D.dim_date(trips),
        "dim_bike": lambda: D.dim_bike(trips, materialize),
        "dim_user_type": lambda: D.dim_user_type(trips, materialize),
        "dim_weather": lambda: D.dim_weather(weather),
    }


def write_warehouse(trips: DataFrame, weather: DataFrame, version_root: str) -> dict[str, DataFrame]:
    """Write dimensions, then the fact built on the written dimensions.

    The five dimension builds are independent jobs; they are submitted
    together so the scheduler can overlap them on the cluster.
    """
    spark = trips.sparkSession

    def materialize(df: DataFrame, name: str) -> DataFrame:
        # The reduced domain is stored inside the version folder, so sizing
        # and numbering it read a small table instead of rescanning trips.
        folder = f"{version_root}/_domains/{name}"
        df.write.mode("errorifexists").parquet(folder)
        return spark.read.parquet(folder)

    dims = build_dimensions(trips, weather, materialize)

    def write(name: str) -> None:
        dims[name]().write.mode("errorifexists").parquet(f"{version_root}/{name}")

    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        for future in [pool.submit(write, name) for name in dims]:
            future.result()
    written: dict[str, DataFrame] = {name: spark.read.parquet(f"{version_root}/{name}") for name in dims}
    # Sorting each file by date keeps Parquet min/max statistics tight, so a
    # date-range filter on the fact skips most row groups.
    fact = fact_trips(trips, written).sortWithinPartitions("date_sk")
    fact.write.mode("errorifexists").parquet(f"{version_root}/fact_trips")
    written["fact_trips"] = spark.read.parquet(f"{version_root}/fact_trips")
    return written


def _fingerprint(spark: SparkSession, source_dir: str) -> str:
    return input_fingerprint(
        spark,
        [raw_tables.table_path(source_dir, "ride_csv_rows"), raw_tables.table_path(source_dir, "weather_docs")],
    )


def publish_warehouse(trips: DataFrame, weather: DataFrame, root: str, **info) -> dict[str, int]:
    """Build all six tables, check their keys and publish them together below ``root``.

    Returns the row count of each table.  On a key violation nothing is published.
    """
    version_root = f"{root}/v={storage.new_version()}"
    built = write_warehouse(trips, weather, version_root)
    report = check_primary_keys(built).collect()
    violations = [r for r in report if r["null_keys"] or r["duplicate_keys"]]
    if violations:
        raise KeyViolation(
            "warehouse not published; key violations: "
            + "; ".join(f"{r['table_name']}({r['key_columns']}): {r['null_keys']} null, "
                        f"{r['duplicate_keys']} repeated" for r in violations)
        )
    counts = {r["table_name"]: r["row_count"] for r in report}
    storage.publish(trips.sparkSession, root, version_root, **info, row_counts=counts)
    return counts


def refresh_warehouse(spark: SparkSession, source_dir: str, work: str) -> DataFrame:
    """Rebuild and publish all six tables together; return (table_name, row_count).

    Trips are staged first unless the staged table was already built from the
    current raw files (by the same code); weather is always re-staged, as the
    documents are small.
    """
    fingerprint = _fingerprint(spark, source_dir)
    # Trips and weather are staged independently; run the two jobs together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        trips_future = pool.submit(current_staged_trips, spark, source_dir, work)
        weather_future = pool.submit(stage_weather, spark, source_dir, work)
        trips, weather = trips_future.result(), weather_future.result()
    counts = publish_warehouse(trips, weather, f"{work}/warehouse", fingerprint=fingerprint)
    return spark.createDataFrame(
        [(name, counts[name]) for name in TABLES], "table_name string, row_count bigint"
    )


def load_archives_into_warehouse(spark: SparkSession, source_dir: str, work: str) -> DataFrame:
    """Build a warehouse from the monthly files and the landed archives together; return its fact.

    It is published apart from that of ``refresh_warehouse``, with keys of its own.  Both
    sources are staged under the file or archive that carried a ride, so loading one again
    replaces its rows.  Archives that cannot be opened add nothing; they are listed in the
    table ``unreadable_archives``.
    """
    columns = [c for c in STAGED_TRIPS_COLUMNS if c != "source_file"]
    archived = ingest_trip_archives(spark, source_dir, work).select(*columns)
    unreadable = archive_ingest_report(spark, source_dir).filter(~F.col("readable")).select("path")
    storage.replace_table(unreadable, f"{work}/unreadable_archives")
    monthly = current_staged_trips(spark, source_dir, work).select(*columns)
    root = f"{work}/warehouse_with_archives"
    publish_warehouse(monthly.unionByName(archived), stage_weather(spark, source_dir, work), root)
    info = storage.current_info(spark, root)
    return spark.read.parquet(f"{info['folder']}/fact_trips")


def published_tables(spark: SparkSession, work: str) -> dict[str, DataFrame] | None:
    info = storage.current_info(spark, f"{work}/warehouse")
    if info is None:
        return None
    return {name: spark.read.parquet(f"{info['folder']}/{name}") for name in TABLES}


def current_warehouse(spark: SparkSession, source_dir: str, work: str) -> dict[str, DataFrame]:
    """The published warehouse, rebuilt first when the raw tables have changed."""
    info = storage.current_info(spark, f"{work}/warehouse")
    if info is None or info.get("fingerprint") != _fingerprint(spark, source_dir):
        refresh_warehouse(spark, source_dir, work)
    tables = published_tables(spark, work)
    assert tables is not None
    return tables


def warehouse_info(spark: SparkSession, work: str) -> str:
    return json.dumps(storage.current_info(spark, f"{work}/warehouse"))
