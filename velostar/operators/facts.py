"""The aggregated trip fact and the report of trips it leaves out.

The fact holds one row per (start date, end date, start station, bike type,
rider type, weather day) with the trip count and exact duration measures.  A
trip that misses any of the four dimension lookups is dropped, as the
warehouse has always done; ``fact_drop_report`` says how many and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.functions.calendar import date_sk
from velostar.functions.measures import hundredths_to_decimal, ratio_half_up
from velostar.functions.timestamps import MICROS_PER_MINUTE, duration_micros
from velostar.operators.cleaning import STAGED_TRIPS_SQL
from velostar.operators.dimensions import (
    DIM_BIKE_SQL,
    DIM_STATION_SQL,
    DIM_USER_TYPE_SQL,
    DIM_WEATHER_SQL,
)
from velostar.operators.joins import bounded_broadcast
from velostar.sources.weather import STAGED_DAILY_WEATHER_SQL

FACT_KEYS = ("date_sk", "end_date_sk", "start_station_sk", "bike_sk", "user_sk", "weather_sk")


def keyed_trips(trips: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Staged trips with their four surrogate keys; unmatched trips are dropped.

    The dimensions are broadcast after a size check, so the trip side is
    never shuffled for the lookups; a station holding a large share of all
    rides therefore causes no skewed join task.
    """
    t = trips.select(
        date_sk("started_at").alias("date_sk"),
        date_sk("ended_at").alias("end_date_sk"),
        F.to_date("started_at").alias("start_date"),
        "start_station_id",
        "rideable_type",
        "member_casual",
        duration_micros("started_at", "ended_at").alias("duration_us"),
    )
    station = bounded_broadcast(
        dims["dim_station"].select("station_id", F.col("station_sk").alias("start_station_sk"))
    )
    bike = bounded_broadcast(dims["dim_bike"].select("bike_type", "bike_sk"))
    user = bounded_broadcast(dims["dim_user_type"].select("user_type", "user_sk"))
    weather = bounded_broadcast(
        dims["dim_weather"].select(F.col("date_key").alias("weather_date"), "weather_sk")
    )
    return (
        t.join(station, t.start_station_id == station.station_id, "inner")
        .join(bike, t.rideable_type == bike.bike_type, "inner")
        .join(user, t.member_casual == user.user_type, "inner")
        .join(weather, t.start_date == weather.weather_date, "inner")
        .select(*FACT_KEYS, "duration_us")
    )


def trip_measures(keyed: DataFrame, keys: tuple[str, ...] = FACT_KEYS) -> DataFrame:
    """Count, mean and total minutes per key, each rounded once, halves up.

    Durations are summed as exact microseconds; total hundredths of a minute
    are ``round(S / 600000)`` and mean hundredths ``round(S / (600000 n))``,
    computed by integer division so no double is ever rounded.
    """
    agg = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("duration_us").alias("duration_us"),
    )
    us, n = F.col("duration_us"), F.col("trip_count")
    per_minute = F.lit(MICROS_PER_MINUTE)
    return agg.select(
        *keys,
        n.cast("bigint").alias("trip_count"),
        hundredths_to_decimal(ratio_half_up(us, per_minute * n)).alias("avg_duration_minutes"),
        hundredths_to_decimal(ratio_half_up(us, per_minute)).alias("total_duration_minutes"),
    )


def fact_trips(trips: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The aggregated trip fact (one hash aggregate after four broadcast lookups)."""
    return trip_measures(keyed_trips(trips, dims))


DROP_REASONS = ("no_station", "no_bike_type", "no_user_type", "no_weather_day", "kept")


def fact_drop_report(trips: DataFrame, dim_station_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Staged trips per first failing lookup, with all five reasons present.

    Reasons are tested in order: start station unknown, bike type missing,
    rider type missing, no staged weather for the start date, else kept.
    """
    station = bounded_broadcast(
        dim_station_df.select(F.col("station_id").alias("known_station")).distinct()
    )
    days = bounded_broadcast(
        weather.select(F.to_date("date_key").alias("weather_date")).distinct()
    )
    t = trips.select(
        "start_station_id", "rideable_type", "member_casual", F.to_date("started_at").alias("start_date")
    )
    j = t.join(station, t.start_station_id == station.known_station, "left").join(
        days, t.start_date == days.weather_date, "left"
    )
    reason = (
        F.when(F.col("known_station").isNull(), "no_station")
        .when(F.col("rideable_type").isNull(), "no_bike_type")
        .when(F.col("member_casual").isNull(), "no_user_type")
        .when(F.col("weather_date").isNull(), "no_weather_day")
        .otherwise("kept")
    )
    counts = j.agg(*[F.count_if(reason == r).alias(r) for r in DROP_REASONS])
    stack = ", ".join(f"'{r}', `{r}`" for r in DROP_REASONS)
    return counts.select(F.expr(f"stack({len(DROP_REASONS)}, {stack}) AS (reason, trips)")).select(
        "reason", F.col("trips").cast("bigint")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

# The aggregated trip fact, measures in exact integer arithmetic.
FACT_TRIPS_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
st AS ({DIM_STATION_SQL}), b AS ({DIM_BIKE_SQL}), u AS ({DIM_USER_TYPE_SQL}), w AS ({DIM_WEATHER_SQL}),
k AS (
  SELECT CAST(year(s.started_at) * 10000 + month(s.started_at) * 100 + day(s.started_at) AS INT) AS date_sk,
         CAST(year(s.ended_at) * 10000 + month(s.ended_at) * 100 + day(s.ended_at) AS INT) AS end_date_sk,
         st.station_sk AS start_station_sk, b.bike_sk, u.user_sk, w.weather_sk,
         epoch_us(s.ended_at) - epoch_us(s.started_at) AS us
  FROM s JOIN st ON s.start_station_id = st.station_id
         JOIN b ON s.rideable_type = b.bike_type
         JOIN u ON s.member_casual = u.user_type
         JOIN w ON CAST(s.started_at AS DATE) = w.date_key),
g AS (SELECT date_sk, end_date_sk, start_station_sk, bike_sk, user_sk, weather_sk,
             count(*) AS n, sum(us) AS us FROM k
      GROUP BY date_sk, end_date_sk, start_station_sk, bike_sk, user_sk, weather_sk)
SELECT date_sk, end_date_sk, start_station_sk, bike_sk, user_sk, weather_sk, n::BIGINT AS trip_count,
       (CAST((2 * us + 600000 * n) // (1200000 * n) AS DECIMAL(18,2)) * 0.01)::DECIMAL(18,2) AS avg_duration_minutes,
       (CAST((2 * us + 600000) // 1200000 AS DECIMAL(18,2)) * 0.01)::DECIMAL(18,2) AS total_duration_minutes
FROM g
"""

# Staged trips per first failing dimension lookup.
FACT_DROP_REPORT_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}), st AS ({DIM_STATION_SQL}),
w AS (SELECT DISTINCT CAST(date_key AS DATE) AS d FROM ({STAGED_DAILY_WEATHER_SQL})),
r AS (
  SELECT CASE WHEN st.station_id IS NULL THEN 'no_station'
              WHEN s.rideable_type IS NULL THEN 'no_bike_type'
              WHEN s.member_casual IS NULL THEN 'no_user_type'
              WHEN w.d IS NULL THEN 'no_weather_day' ELSE 'kept' END AS reason
  FROM s LEFT JOIN st ON s.start_station_id = st.station_id
         LEFT JOIN w ON CAST(s.started_at AS DATE) = w.d),
reasons AS (SELECT * FROM (VALUES ('no_station'), ('no_bike_type'), ('no_user_type'), ('no_weather_day'), ('kept')) v(reason))
SELECT reasons.reason, count(r.reason)::BIGINT AS trips
FROM reasons LEFT JOIN r ON reasons.reason = r.reason GROUP BY reasons.reason
"""

# Every table of the warehouse as a CTE list, for analyses over it.
WAREHOUSE_CTES_SQL = f"""
dim_station AS ({DIM_STATION_SQL}), dim_bike AS ({DIM_BIKE_SQL}), dim_user_type AS ({DIM_USER_TYPE_SQL}),
dim_weather AS ({DIM_WEATHER_SQL}), fact_trips AS ({FACT_TRIPS_SQL})
"""

# Spot check of the built warehouse.
WAREHOUSE_ROW_COUNTS_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}
SELECT (SELECT count(*) FROM fact_trips)::BIGINT AS fact_rows,
       (SELECT coalesce(sum(trip_count), 0) FROM fact_trips)::BIGINT AS total_trips,
       (SELECT count(*) FROM dim_station)::BIGINT AS station_rows
"""
