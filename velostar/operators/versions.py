"""Newest versions of republished rides, and the dated versions of station names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.operators.cleaning import STAGED_TRIPS_SQL

# What makes one published version of a ride newer than another, most telling first.
NEWEST_BY = ("source_file", "ended_at", "started_at")


def unique_trips(trips: DataFrame) -> DataFrame:
    """One row per ride id, its newest version; rows without an id all stay.

    Versions are compared as whole rows, by ``NEWEST_BY`` and then by the other columns
    in order, so the outcome depends neither on the order of the rows nor on copies.
    Null is lowest.  Each task first reduces its own rows, so a ride id with very many
    copies never meets in one place.
    """
    order = [*NEWEST_BY, *(c for c in trips.columns if c not in NEWEST_BY)]
    identified = trips.filter(F.col("ride_id").isNotNull())
    newest = identified.groupBy("ride_id").agg(F.max(F.struct(*order)).alias("version")).select("version.*")
    return newest.select(*trips.columns).unionByName(trips.filter(F.col("ride_id").isNull()))


def station_names_by_date(trips: DataFrame) -> DataFrame:
    """Per station and date with uses, the name used most (ties: the smallest name).

    A ride uses its start station on its start date and its end station on its end
    date.  Spaces around a name do not count, and uses without a name are left out.
    """
    uses = trips.select(F.inline(F.array(*[
        F.struct(
            F.col(f"{end}_station_id").alias("station_id"), F.trim(f"{end}_station_name").alias("station_name"),
            F.to_date(time).alias("date_key"),
        )
        for end, time in (("start", "started_at"), ("end", "ended_at"))
    ]))).filter(F.col("station_id").isNotNull() & (F.col("station_name") != ""))
    counts = uses.groupBy("station_id", "date_key", "station_name").agg(F.count(F.lit(1)).alias("uses"))
    best = F.min(F.struct(-F.col("uses"), F.col("station_name").alias("station_name")))
    return counts.groupBy("station_id", "date_key").agg(best.alias("best")).select("station_id", "date_key", "best.station_name")


def station_history(trips: DataFrame) -> DataFrame:
    """Every name a station has borne, with the dates from and to which it held.

    A version is an unbroken run of one name along the station's dates with uses; a name
    that returns makes a new one.  Versions follow each other without gaps, and the last
    is open.  Windows run over one row per station and date, whatever the number of rides.
    """
    in_time = Window.partitionBy("station_id").orderBy("date_key")
    previous = F.lag("station_name").over(in_time)
    begun = station_names_by_date(trips).withColumn("previous", previous).filter(
        F.col("previous").isNull() | (F.col("previous") != F.col("station_name"))
    )
    following = F.lead("date_key").over(in_time)
    return begun.select(
        "station_id", F.row_number().over(in_time).cast("int").alias("version"), "station_name",
        F.col("date_key").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``ride_csv_rows``.

_OTHER_COLUMNS = (
    "ride_id", "rideable_type", "start_station_name", "start_station_id", "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng", "member_casual", "duration_minutes",
)
_NEWEST_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in (*NEWEST_BY, *_OTHER_COLUMNS))

# The newest version of every staged ride.
UNIQUE_TRIPS_SQL = f"""
SELECT * EXCLUDE (newness) FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY {_NEWEST_SQL}) AS newness FROM ({STAGED_TRIPS_SQL}))
WHERE newness = 1 OR ride_id IS NULL
"""

# The dated versions of every station's name.
STATION_HISTORY_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
u AS (
  SELECT start_station_id AS station_id, trim(start_station_name, ' ') AS station_name, CAST(started_at AS DATE) AS d FROM s
  UNION ALL SELECT end_station_id, trim(end_station_name, ' '), CAST(ended_at AS DATE) FROM s),
c AS (SELECT station_id, d, station_name, count(*) AS n FROM u WHERE station_name <> '' GROUP BY ALL),
b AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY station_id, d ORDER BY n DESC, station_name) = 1),
r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY d)
            - row_number() OVER (PARTITION BY station_id, station_name ORDER BY d) AS run FROM b),
v AS (SELECT station_id, station_name, min(d) AS valid_from FROM r GROUP BY station_id, station_name, run)
SELECT station_id, row_number() OVER w::INT AS version, station_name, valid_from,
       CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY station_id ORDER BY valid_from)
"""
