"""The five dimensions of the trip warehouse.

Each dimension reduces staged rows to its distinct domain values first
(partial aggregation on the map side), and only then numbers them, so the
ordering step sees dimension-sized input.  A build may pass ``materialize``
(a function that writes a frame and returns it read back): the reduced domain
is then stored once, so measuring and numbering it do not rescan the trips.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.functions.calendar import date_sk, day_name
from velostar.functions.measures import rain_class
from velostar.operators.cleaning import STAGED_TRIPS_SQL
from velostar.operators.keys import surrogate_key
from velostar.sources.weather import STAGED_DAILY_WEATHER_SQL

# Writes a frame and returns it read back, cutting its lineage.
Materialize = Callable[[DataFrame, str], DataFrame]


def _kept(df: DataFrame, name: str, materialize: Materialize | None) -> DataFrame:
    return materialize(df, name) if materialize is not None else df


def station_endpoints(trips: DataFrame) -> DataFrame:
    """Distinct (station_id, station_name, lat, lng) seen at either end of a ride.

    Both ends come from one scan (``inline`` of a two-element array) rather
    than a union of two scans; rows without a station id are skipped.
    """
    ends = F.array(
        F.struct(
            F.col("start_station_id").alias("station_id"),
            F.col("start_station_name").alias("station_name"),
            F.col("start_lat").alias("lat"),
            F.col("start_lng").alias("lng"),
        ),
        F.struct(
            F.col("end_station_id").alias("station_id"),
            F.col("end_station_name").alias("station_name"),
            F.col("end_lat").alias("lat"),
            F.col("end_lng").alias("lng"),
        ),
    )
    return (
        trips.select(F.inline(ends))
        .filter(F.col("station_id").isNotNull())
        .distinct()
    )


def conform_stations(endpoints: DataFrame) -> DataFrame:
    """One row per station id: greatest name (binary order), mean lat and lng.

    The means run over the distinct endpoint tuples, not over rides.
    """
    return endpoints.groupBy("station_id").agg(
        F.max("station_name").alias("station_name"),
        F.avg("lat").alias("lat"),
        F.avg("lng").alias("lng"),
    )


def dim_station(trips: DataFrame, materialize: Materialize | None = None) -> DataFrame:
    """station_sk, station_id, station_name, lat, lng; keyed in station_id order."""
    stations = _kept(conform_stations(station_endpoints(trips)), "dim_station", materialize)
    return surrogate_key(stations, ["station_id"], "station_sk")


def observed_dates(trips: DataFrame) -> DataFrame:
    """Distinct calendar dates on which a ride starts or ends (one scan)."""
    return (
        trips.select(F.explode(F.array(F.to_date("started_at"), F.to_date("ended_at"))).alias("date_key"))
        .filter(F.col("date_key").isNotNull())
        .distinct()
    )


def dim_date(trips: DataFrame) -> DataFrame:
    """date_sk, date_key, year, month, day, day_of_week for observed dates only."""
    d = F.col("date_key")
    return observed_dates(trips).select(
        date_sk(d).alias("date_sk"),
        d.alias("date_key"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_of_week"),
    )


def _domain(trips: DataFrame, source: str, name: str, key: str, materialize: Materialize | None) -> DataFrame:
    values = trips.select(F.col(source).alias(name)).filter(F.col(name).isNotNull()).distinct()
    return surrogate_key(_kept(values, key, materialize), [name], key)


def dim_bike(trips: DataFrame, materialize: Materialize | None = None) -> DataFrame:
    """bike_sk, bike_type: distinct non-null bike types in binary order."""
    return _domain(trips, "rideable_type", "bike_type", "bike_sk", materialize)


def dim_user_type(trips: DataFrame, materialize: Materialize | None = None) -> DataFrame:
    """user_sk, user_type: distinct non-null rider types in binary order."""
    return _domain(trips, "member_casual", "user_type", "user_sk", materialize)


def dim_weather(weather: DataFrame, light_max: float = 5.0) -> DataFrame:
    """Every staged weather day with its date key and rain class, keyed by date.

    Staged weather holds one row per calendar day, so the numbering needs no
    size check.
    """
    dated = weather.select(
        F.to_date("date_key").alias("date_key"),
        "temp_max_celsius",
        "temp_min_celsius",
        "precipitation_mm",
    )
    keyed = surrogate_key(dated, ["date_key"], "weather_sk", max_single_task_rows=None)
    return keyed.select(
        "weather_sk",
        date_sk("date_key").alias("date_sk"),
        "date_key",
        "temp_max_celsius",
        "temp_min_celsius",
        "precipitation_mm",
        rain_class("precipitation_mm", light_max).alias("weather_condition"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.


def _date_sk_sql(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INT)"


# The station dimension.
DIM_STATION_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
e AS (
  SELECT DISTINCT station_id, station_name, lat, lng FROM (
    SELECT start_station_id AS station_id, start_station_name AS station_name, start_lat AS lat, start_lng AS lng
    FROM s WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id, end_station_name, end_lat, end_lng FROM s WHERE end_station_id IS NOT NULL)),
c AS (SELECT station_id, max(station_name) AS station_name, avg(lat) AS lat, avg(lng) AS lng
      FROM e GROUP BY station_id)
SELECT CAST(row_number() OVER (ORDER BY station_id) AS BIGINT) AS station_sk, station_id, station_name, lat, lng
FROM c
"""

# The date dimension.
DIM_DATE_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
d AS (SELECT DISTINCT x AS date_key FROM (
        SELECT CAST(started_at AS DATE) AS x FROM s UNION ALL SELECT CAST(ended_at AS DATE) FROM s)
      WHERE x IS NOT NULL)
SELECT {_date_sk_sql("date_key")} AS date_sk, date_key, CAST(year(date_key) AS INT) AS year,
       CAST(month(date_key) AS INT) AS month, CAST(day(date_key) AS INT) AS day, dayname(date_key) AS day_of_week
FROM d
"""

# The bike-type dimension.
DIM_BIKE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bike_type) AS BIGINT) AS bike_sk, bike_type
FROM (SELECT DISTINCT rideable_type AS bike_type FROM ({STAGED_TRIPS_SQL}) WHERE rideable_type IS NOT NULL)
"""

# The rider-type dimension.
DIM_USER_TYPE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_type) AS BIGINT) AS user_sk, user_type
FROM (SELECT DISTINCT member_casual AS user_type FROM ({STAGED_TRIPS_SQL}) WHERE member_casual IS NOT NULL)
"""

# The weather dimension.
DIM_WEATHER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY date_key) AS BIGINT) AS weather_sk, {_date_sk_sql("date_key")} AS date_sk,
       date_key, temp_max_celsius, temp_min_celsius, precipitation_mm,
       CASE WHEN precipitation_mm = 0 THEN '1_Trocken'
            WHEN precipitation_mm > 0 AND precipitation_mm <= 5 THEN '2_Leichter Regen (0-5mm)'
            ELSE '3_Starker Regen (>5mm)' END AS weather_condition
FROM (SELECT CAST(date_key AS DATE) AS date_key, temp_max_celsius, temp_min_celsius, precipitation_mm
      FROM ({STAGED_DAILY_WEATHER_SQL}))
"""
