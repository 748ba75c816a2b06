"""Trip rows as a stream: continuous staging and running counts.

The raw trip table is read with the file stream source; every micro-batch
is cleaned row by row with the same rules as the batch staging job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators.cleaning import DEFAULT_RULES, STAGED_TRIPS_SQL, TripRules, clean_trips
from velostar.functions.timestamps import hour_start
from velostar.session import is_directory
from velostar.sources.tables import RAW_TABLES, table_path
from velostar.streaming.sinks import committing_writer, read_committed


def read_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int = 64) -> DataFrame:
    """The raw table ``name`` as a stream of appended files."""
    path = table_path(source_dir, name)
    schema = spark.read.parquet(path).select(*RAW_TABLES[name]).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if not is_directory(spark, path):
        # A table stored as a single file: watch its folder for that file name.
        reader = reader.option("pathGlobFilter", path.rsplit("/", 1)[1])
        path = path.rsplit("/", 1)[0]
    return reader.parquet(path).select(*RAW_TABLES[name])


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_trip_staging(spark: SparkSession, source_dir: str, work: str, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Append cleaned rows to a staged table; exactly once across restarts.

    The Parquet file sink records committed files in its own log, and the
    checkpoint records consumed input, so a restart resumes from saved
    progress without losing or repeating rows.  No state is kept: each row
    is cleaned on its own.
    """
    out = f"{work}/streams/staged_trips"
    cleaned = clean_trips(read_stream(spark, source_dir, "ride_csv_rows"), rules)
    # Rows are written as they come: a folder per source file would have each task
    # sort its rows first, in memory that grows with them.
    _run(
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/streams/_checkpoints/staged_trips")
        .option("path", out)
        .outputMode("append")
    )
    return spark.read.parquet(out).select(*cleaned.columns)


def stream_daily_trip_counts(spark: SparkSession, source_dir: str, work: str, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Running count of staged trips per start date, late rows included.

    A stateful aggregation keeps one total per date (a few thousand keys);
    without a watermark a row arriving months late still updates its date.
    Each batch commits the totals it changed; the current total of a date is
    the one from its latest batch.
    """
    out = f"{work}/streams/daily_trip_counts"
    counts = (
        clean_trips(read_stream(spark, source_dir, "ride_csv_rows"), rules)
        .groupBy(F.to_date("started_at").alias("date_key"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    )
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/streams/_checkpoints/daily_trip_counts")
        .foreachBatch(committing_writer(out))
    )
    batches = read_committed(spark, out, "date_key date, trips bigint")
    return batches.groupBy("date_key").agg(F.max_by("trips", "batch_id").alias("trips"))


def stream_hourly_station_starts(spark: SparkSession, source_dir: str, work: str, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Staged ride starts per station and clock hour, late rows included.

    Station-hours grow without bound, so no streaming state is kept: each
    batch commits its own partial counts, and reading adds the partials up.
    A row however late lands in its own hour.
    """
    out = f"{work}/streams/hourly_station_starts"
    partial = clean_trips(read_stream(spark, source_dir, "ride_csv_rows"), rules).select(
        "start_station_id", hour_start("started_at").alias("hour_start")
    )

    def write(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy("start_station_id", "hour_start").agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
        committing_writer(out)(counts, batch_id)

    _run(
        partial.writeStream.outputMode("append")
        .option("checkpointLocation", f"{work}/streams/_checkpoints/hourly_station_starts")
        .foreachBatch(write)
    )
    batches = read_committed(spark, out, "start_station_id string, hour_start timestamp_ntz, trips bigint")
    return batches.groupBy("start_station_id", "hour_start").agg(F.sum("trips").cast("bigint").alias("trips"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the final results over the whole table.

# Staged trips per start date.
DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(started_at AS DATE) AS date_key, count(*)::BIGINT AS trips FROM ({STAGED_TRIPS_SQL}) GROUP BY 1
"""

# Staged trips per start station and clock hour.
HOURLY_STATION_STARTS_SQL = f"""
SELECT start_station_id, date_trunc('hour', started_at) AS hour_start, count(*)::BIGINT AS trips
FROM ({STAGED_TRIPS_SQL}) GROUP BY 1, 2
"""
