"""Surrogate keys and key validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


# Largest input numbered by one global window in a single task.
MAX_SINGLE_TASK_ROWS = 5_000_000


def surrogate_key(
    df: DataFrame, order_by: list[str], name: str, max_single_task_rows: int | None = MAX_SINGLE_TASK_ROWS
) -> DataFrame:
    """Prepend ``name``: the rows numbered 1..n in ascending ``order_by`` order.

    ``df`` is a dimension's distinct domain (stations, dates, bike and rider
    types, weather days), never trips.  Its size is measured first: up to
    ``max_single_task_rows`` rows a global ``row_number`` sorts them in one
    task; above that the rows are range-partitioned and sorted across the
    cluster and ``zipWithIndex`` numbers them partition by partition, which
    follows the global order.  ``max_single_task_rows=None`` skips the
    measurement for domains bounded by construction (one row per calendar
    day).  Keys are renumbered on every build, so a fact must always be
    rebuilt with its dimensions.
    """
    order = [F.col(c).asc() for c in order_by]
    if max_single_task_rows is None or df.count() <= max_single_task_rows:
        return df.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name), *df.columns)
    spark = df.sparkSession
    numbered = df.orderBy(*order).rdd.zipWithIndex().map(lambda pair: (pair[1] + 1, *pair[0]))
    schema = StructType([StructField(name, LongType(), False), *df.schema.fields])
    return spark.createDataFrame(numbered, schema)


def key_violations(df: DataFrame, table_name: str, key_columns: list[str]) -> DataFrame:
    """One row: null_keys (rows with a null key column) and duplicate_keys
    (rows beyond the first for each repeated key value)."""
    keys = df.select(*[F.col(c).alias(f"key_{i}") for i, c in enumerate(key_columns)])
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in keys.columns])
    per_key = keys.groupBy(*keys.columns).agg(
        F.count(F.lit(1)).alias("n"), F.max(any_null.cast("int")).alias("has_null")
    )
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("has_null") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(key_columns)).alias("key_columns"),
        "null_keys",
        "duplicate_keys",
        "row_count",
    )


# The keys every warehouse table must keep unique and non-null.
WAREHOUSE_KEYS = (
    ("dim_station", ("station_sk",)),
    ("dim_station", ("station_id",)),
    ("dim_date", ("date_sk",)),
    ("dim_bike", ("bike_sk",)),
    ("dim_bike", ("bike_type",)),
    ("dim_user_type", ("user_sk",)),
    ("dim_user_type", ("user_type",)),
    ("dim_weather", ("weather_sk",)),
    ("dim_weather", ("date_key",)),
    ("fact_trips", ("date_sk", "end_date_sk", "start_station_sk", "bike_sk", "user_sk", "weather_sk")),
)


def key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, key): null keys, repeated keys and the table's row count (one job)."""
    parts = [key_violations(tables[t], t, list(cols)) for t, cols in WAREHOUSE_KEYS]
    return reduce(DataFrame.unionByName, parts)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, key) over the warehouse tables."""
    return key_report(tables).drop("row_count")
