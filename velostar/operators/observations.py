"""Rides beside the current weather last observed before they started."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.functions.timestamps import hour_start
from velostar.operators.cleaning import STAGED_TRIPS_SQL
from velostar.operators.joins import bounded_broadcast
from velostar.sources.weather import EARLIEST_OBSERVATION_SQL

CITY_ZONE = "America/New_York"

# An hour's row has at most 120 observations, about 4 kB; usually it has eight.
MAX_BROADCAST_HOURS = 100_000

# Observation times as the service reports them, in GMT.
OBSERVATION_TIME_SHAPE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}"


def observations_by_hour(observations: DataFrame, zone: str = CITY_ZONE) -> DataFrame:
    """Per clock hour: what was observed in it and in the hour before, on the city's clocks.

    Times that are not a real minute are left out.  When clocks are set back, two
    observations can read the same; the later moment is kept.
    """
    text = F.col("observation_time")
    timed = observations.select(
        F.when(text.rlike(rf"^{OBSERVATION_TIME_SHAPE}\z"), text.try_cast("timestamp_ntz")).alias("moment"),
        "temperature_celsius", "windspeed_kmh",
    ).filter(F.col("moment").isNotNull())
    local = timed.withColumn("observed_at", F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("moment")))
    latest = local.groupBy("observed_at").agg(F.max_by(F.struct("temperature_celsius", "windspeed_kmh"), "moment").alias("v"))
    hour = hour_start("observed_at")
    return latest.select(
        F.explode(F.array(hour, hour + F.expr("INTERVAL 1 HOUR"))).alias("hour"),
        F.struct("observed_at", "v.temperature_celsius", "v.windspeed_kmh").alias("observation"),
    ).groupBy("hour").agg(F.collect_list("observation").alias("observations"))


def with_last_observation(trips: DataFrame, by_hour: DataFrame) -> DataFrame:
    """Every ride with the latest observation of the 60 minutes up to its start, or nulls.

    ``by_hour`` is the written result of ``observations_by_hour``.  Rides meet it on
    their start hour alone, so each looks through one short list, and while the list
    of hours is small enough to broadcast, rides are not shuffled.
    """
    started = F.col("started_at")
    hours = bounded_broadcast(by_hour, MAX_BROADCAST_HOURS)
    joined = trips.select("ride_id", "started_at", hour_start("started_at").alias("hour")).join(hours, "hour", "left")
    recent = F.filter(
        "observations", lambda o: (o["observed_at"] <= started) & (o["observed_at"] >= started - F.expr("INTERVAL 60 MINUTES"))
    )
    return joined.select("ride_id", "started_at", F.array_max(recent).alias("last")).select("ride_id", "started_at", "last.*")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

# Staged rides with the last observation of the hour before their start.
TRIPS_WITH_CURRENT_WEATHER_SQL = f"""
WITH t AS (
  SELECT TRY_CAST(observation_time AS TIMESTAMP) AS moment, temperature_celsius, windspeed_kmh
  FROM ({EARLIEST_OBSERVATION_SQL}) WHERE regexp_full_match(observation_time, '{OBSERVATION_TIME_SHAPE}')),
o AS (
  SELECT timezone('{CITY_ZONE}', timezone('UTC', moment)) AS observed_at, temperature_celsius, windspeed_kmh,
         row_number() OVER (PARTITION BY timezone('{CITY_ZONE}', timezone('UTC', moment)) ORDER BY moment DESC) AS rn
  FROM t WHERE moment IS NOT NULL),
j AS (
  SELECT s.ride_id, s.started_at, o.observed_at, o.temperature_celsius, o.windspeed_kmh,
         o.observed_at >= s.started_at - INTERVAL 60 MINUTES AS recent
  FROM ({STAGED_TRIPS_SQL}) s ASOF LEFT JOIN (SELECT * FROM o WHERE rn = 1) o ON s.started_at >= o.observed_at)
SELECT ride_id, started_at, CASE WHEN recent THEN observed_at END AS observed_at,
       CASE WHEN recent THEN temperature_celsius END AS temperature_celsius,
       CASE WHEN recent THEN windspeed_kmh END AS windspeed_kmh
FROM j
"""
