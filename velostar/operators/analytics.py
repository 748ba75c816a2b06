"""Analyses over the published warehouse: how, when and in what weather people ride.

Trips are always ``sum(trip_count)``: a fact row can hold many trips, so
counting fact rows undercounts.  Mean durations are rolled up as total
minutes over trips, never as a mean of stored means.  Every join here goes
from the fact to a dimension, which is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.functions.calendar import iso_year
from velostar.functions.measures import hundredths_to_decimal, rain_class, ratio_half_up
from velostar.operators.dimensions import DIM_DATE_SQL
from velostar.operators.facts import WAREHOUSE_CTES_SQL
from velostar.operators.cleaning import STAGED_TRIPS_SQL
from velostar.operators.joins import bounded_broadcast


def _with_dim(fact: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    return fact.join(bounded_broadcast(dim.select(key, *cols)), key, "inner")


def filter_year(fact: DataFrame, year: int) -> DataFrame:
    """Fact rows starting in ``year``; a plain range on date_sk reaches the scan."""
    return fact.filter(F.col("date_sk").between(year * 10000 + 101, year * 10000 + 1231))


def trips_by_bike_type(wh: dict[str, DataFrame]) -> DataFrame:
    """Trips per bike type: summed trip counts of the fact, by the bike dimension."""
    j = _with_dim(wh["fact_trips"].select("bike_sk", "trip_count"), wh["dim_bike"], "bike_sk", ["bike_type"])
    return j.groupBy("bike_type").agg(F.sum("trip_count").cast("bigint").alias("trips"))


def daily_trips_weather(wh: dict[str, DataFrame]) -> DataFrame:
    """Trips per start day beside the day's maximum temperature and rainfall."""
    f = wh["fact_trips"].select("weather_sk", "trip_count")
    daily = f.groupBy("weather_sk").agg(F.sum("trip_count").alias("trips"))
    j = _with_dim(daily, wh["dim_weather"], "weather_sk", ["date_key", "temp_max_celsius", "precipitation_mm"])
    return j.select("date_key", "temp_max_celsius", "precipitation_mm", F.col("trips").cast("bigint"))


def seasonal_trend(wh: dict[str, DataFrame]) -> DataFrame:
    """The daily series with year and day of year, one series per year."""
    d = daily_trips_weather(wh)
    return d.select(
        F.year("date_key").alias("year"),
        F.dayofyear("date_key").alias("day_of_year"),
        "date_key",
        "trips",
        "temp_max_celsius",
    )


def daily_trips_rain(wh: dict[str, DataFrame], year: int = 2023) -> DataFrame:
    """Trips per start day of ``year`` with rainfall and stored rain class."""
    f = filter_year(wh["fact_trips"].select("date_sk", "weather_sk", "trip_count"), year)
    daily = f.groupBy("weather_sk").agg(F.sum("trip_count").alias("trips"))
    j = _with_dim(daily, wh["dim_weather"], "weather_sk", ["date_key", "precipitation_mm", "weather_condition"])
    return j.select("date_key", "precipitation_mm", "weather_condition", F.col("trips").cast("bigint"))


def avg_daily_trips_by_condition(wh: dict[str, DataFrame], year: int = 2023) -> DataFrame:
    """Days and mean daily trips per stored rain class in ``year``."""
    d = daily_trips_rain(wh, year)
    return d.groupBy("weather_condition").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg("trips").alias("avg_daily_trips"),
    )


def avg_daily_trips_by_rain_bucket(wh: dict[str, DataFrame], year: int = 2023, light_max: float = 5.0) -> DataFrame:
    """Mean daily trips per rain class worked out from rainfall at query time."""
    d = daily_trips_rain(wh, year).withColumn("rain_category", rain_class("precipitation_mm", light_max))
    agg = d.groupBy("rain_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg("trips").alias("avg_daily_trips"),
    )
    return agg.withColumn("avg_label", F.col("avg_daily_trips").cast("bigint"))


def temperature_band_demand(wh: dict[str, DataFrame], width: int = 5) -> DataFrame:
    """Days, mean, min and max daily trips per band of maximum temperature."""
    d = daily_trips_weather(wh).filter(F.col("temp_max_celsius").isNotNull())
    band = (F.lit(width) * F.floor(F.col("temp_max_celsius") / F.lit(width))).cast("int")
    return d.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg("trips").alias("avg_daily_trips"),
        F.min("trips").cast("bigint").alias("min_trips"),
        F.max("trips").cast("bigint").alias("max_trips"),
    )


def member_share_by_condition(wh: dict[str, DataFrame], member_label: str = "member") -> DataFrame:
    """Trips, member trips and the member share per rain class."""
    f = wh["fact_trips"].groupBy("weather_sk", "user_sk").agg(F.sum("trip_count").alias("trips"))
    j = _with_dim(f, wh["dim_weather"], "weather_sk", ["weather_condition"])
    j = _with_dim(j, wh["dim_user_type"], "user_sk", ["user_type"])
    agg = j.groupBy("weather_condition").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.coalesce(F.sum(F.when(F.col("user_type") == F.lit(member_label), F.col("trips"))), F.lit(0))
        .cast("bigint")
        .alias("member_trips"),
    )
    return agg.withColumn("member_share", F.col("member_trips") / F.col("trips"))


def monthly_trips_by_bike_type(wh: dict[str, DataFrame]) -> DataFrame:
    """Trips and exact riding minutes per start month and bike type."""
    f = wh["fact_trips"].select(
        F.call_function("div", F.col("date_sk"), F.lit(10000)).cast("int").alias("year"),
        (F.call_function("div", F.col("date_sk"), F.lit(100)) % 100).cast("int").alias("month"),
        "bike_sk",
        "trip_count",
        "total_duration_minutes",
    )
    agg = f.groupBy("year", "month", "bike_sk").agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum("total_duration_minutes").cast("decimal(28,2)").alias("total_minutes"),
    )
    j = _with_dim(agg, wh["dim_bike"], "bike_sk", ["bike_type"])
    return j.select("year", "month", "bike_type", "trips", "total_minutes")


def calendar_rollup(wh: dict[str, DataFrame]) -> DataFrame:
    """Trips and minutes per day, month, quarter, year and overall (one ``rollup``)."""
    daily = wh["fact_trips"].groupBy("date_sk").agg(
        F.sum("trip_count").alias("trips"),
        F.sum("total_duration_minutes").alias("total_minutes"),
    )
    d = F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd")
    days = daily.select(
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        d.alias("date_key"), "trips", "total_minutes",
    )
    sums = [F.sum("trips").cast("bigint").alias("trips"), F.sum("total_minutes").cast("decimal(28,2)").alias("total_minutes")]
    rolled = days.rollup("year", "quarter", "month", "date_key").agg(*sums, F.grouping_id().alias("gid")).filter("gid < 15")
    # A total of its own, as a roll-up of no rows has none.
    total = days.agg(*sums).withColumn("gid", F.lit(15))
    rolled = rolled.unionByName(total, allowMissingColumns=True)
    level = (
        F.when(F.col("gid") == 0, "day").when(F.col("gid") == 1, "month")
        .when(F.col("gid") == 3, "quarter").when(F.col("gid") == 7, "year").otherwise("all")
    )
    hundredths = (F.col("total_minutes") * 100).cast("bigint")
    return rolled.select(
        level.alias("level"),
        F.col("year").cast("int"), F.col("quarter").cast("int"), F.col("month").cast("int"),
        "date_key", "trips", "total_minutes",
        hundredths_to_decimal(ratio_half_up(hundredths, F.col("trips"), scale=1)).alias("avg_minutes"),
    )


def calendar_hierarchy(dim_date_df: DataFrame) -> DataFrame:
    """The date dimension with quarter and ISO week levels."""
    d = F.col("date_key")
    return dim_date_df.select(
        "date_sk", "date_key", "year",
        F.quarter(d).alias("quarter"), "month",
        F.weekofyear(d).alias("iso_week"),
        iso_year(d).alias("iso_year"),
    )


def hourly_trips_by_rain_class(trips: DataFrame, dim_weather_df: DataFrame, no_weather: str = "no_weather") -> DataFrame:
    """Rides per start hour under each rain class, normalised by that class's ride days.

    Rides are first reduced to (start date, hour) counts, so the join and the
    day count work on a few thousand rows however many rides there are.
    """
    per_hour = trips.groupBy(F.to_date("started_at").alias("start_date"), F.hour("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    w = bounded_broadcast(dim_weather_df.select(F.col("date_key").alias("w_date"), "weather_condition"))
    j = per_hour.join(w, per_hour.start_date == w.w_date, "left").withColumn(
        "weather_condition", F.coalesce("weather_condition", F.lit(no_weather))
    )
    days = j.groupBy("weather_condition").agg(F.count_distinct("start_date").alias("days"))
    by_hour = j.groupBy("weather_condition", "hour").agg(F.sum("trips").cast("bigint").alias("trips"))
    out = by_hour.join(days, "weather_condition")
    return out.select(
        "weather_condition", F.col("hour").cast("int"), "trips", F.col("days").cast("bigint"),
        (F.col("trips") / F.col("days")).alias("trips_per_day"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

# Trips per bike type.
TRIPS_BY_BIKE_TYPE_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}
SELECT b.bike_type, sum(f.trip_count)::BIGINT AS trips
FROM fact_trips f JOIN dim_bike b ON f.bike_sk = b.bike_sk GROUP BY b.bike_type
"""

# Trips per start day with that day's maximum temperature and rainfall.
DAILY_TRIPS_WEATHER_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}
SELECT w.date_key, w.temp_max_celsius, w.precipitation_mm, sum(f.trip_count)::BIGINT AS trips
FROM fact_trips f JOIN dim_weather w ON f.weather_sk = w.weather_sk
GROUP BY w.date_key, w.temp_max_celsius, w.precipitation_mm
"""

# Daily trips and maximum temperature per year and day of year.
SEASONAL_TREND_SQL = f"""
SELECT CAST(year(date_key) AS INT) AS year, CAST(dayofyear(date_key) AS INT) AS day_of_year, date_key, trips,
       temp_max_celsius
FROM ({DAILY_TRIPS_WEATHER_SQL})
"""

# Trips per 2023 start day with rainfall and stored rain class.
DAILY_TRIPS_RAIN_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}
SELECT w.date_key, w.precipitation_mm, w.weather_condition, sum(f.trip_count)::BIGINT AS trips
FROM fact_trips f JOIN dim_weather w ON f.weather_sk = w.weather_sk
WHERE f.date_sk BETWEEN 20230101 AND 20231231
GROUP BY w.date_key, w.precipitation_mm, w.weather_condition
"""

# Mean daily trips per stored rain class in 2023.
AVG_DAILY_TRIPS_BY_CONDITION_SQL = f"""
SELECT weather_condition, count(*)::BIGINT AS days, avg(trips) AS avg_daily_trips
FROM ({DAILY_TRIPS_RAIN_SQL}) GROUP BY weather_condition
"""

# Mean daily trips per rain class computed from rainfall in 2023.
AVG_DAILY_TRIPS_BY_RAIN_BUCKET_SQL = f"""
SELECT rain_category, count(*)::BIGINT AS days, avg(trips) AS avg_daily_trips,
       CAST(trunc(avg(trips)) AS BIGINT) AS avg_label
FROM (SELECT trips, CASE WHEN precipitation_mm = 0 THEN '1_Trocken'
                         WHEN precipitation_mm > 0 AND precipitation_mm <= 5 THEN '2_Leichter Regen (0-5mm)'
                         ELSE '3_Starker Regen (>5mm)' END AS rain_category
      FROM ({DAILY_TRIPS_RAIN_SQL}))
GROUP BY rain_category
"""

# Daily trips by 5-degree band of maximum temperature.
TEMPERATURE_BAND_DEMAND_SQL = f"""
SELECT CAST(5 * floor(temp_max_celsius / 5) AS INT) AS band, count(*)::BIGINT AS days,
       avg(trips) AS avg_daily_trips, min(trips)::BIGINT AS min_trips, max(trips)::BIGINT AS max_trips
FROM ({DAILY_TRIPS_WEATHER_SQL}) WHERE temp_max_celsius IS NOT NULL
GROUP BY CAST(5 * floor(temp_max_celsius / 5) AS INT)
"""

# Member share of trips per rain class.
MEMBER_SHARE_BY_CONDITION_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}
SELECT w.weather_condition, sum(f.trip_count)::BIGINT AS trips,
       coalesce(sum(f.trip_count) FILTER (WHERE u.user_type = 'member'), 0)::BIGINT AS member_trips,
       coalesce(sum(f.trip_count) FILTER (WHERE u.user_type = 'member'), 0) / sum(f.trip_count) AS member_share
FROM fact_trips f JOIN dim_weather w ON f.weather_sk = w.weather_sk JOIN dim_user_type u ON f.user_sk = u.user_sk
GROUP BY w.weather_condition
"""

# Trips and minutes per start month and bike type.
MONTHLY_TRIPS_BY_BIKE_TYPE_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}
SELECT CAST(f.date_sk // 10000 AS INT) AS year, CAST((f.date_sk // 100) % 100 AS INT) AS month, b.bike_type,
       sum(f.trip_count)::BIGINT AS trips, sum(f.total_duration_minutes)::DECIMAL(28,2) AS total_minutes
FROM fact_trips f JOIN dim_bike b ON f.bike_sk = b.bike_sk
GROUP BY 1, 2, 3
"""

# Trips and minutes rolled up the calendar.
CALENDAR_ROLLUP_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
d AS (SELECT strptime(CAST(date_sk AS VARCHAR), '%Y%m%d')::DATE AS date_key, trip_count, total_duration_minutes
      FROM fact_trips),
x AS (SELECT CAST(year(date_key) AS INT) AS year, CAST(quarter(date_key) AS INT) AS quarter,
             CAST(month(date_key) AS INT) AS month, date_key, trip_count, total_duration_minutes FROM d),
r AS (SELECT year, quarter, month, date_key, sum(trip_count) AS trips,
             sum(total_duration_minutes)::DECIMAL(28,2) AS total_minutes, GROUPING(year, quarter, month, date_key) AS gid
      FROM x GROUP BY ROLLUP (year, quarter, month, date_key))
SELECT CASE gid WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'all' END AS level,
       year, quarter, month, date_key, trips::BIGINT AS trips, total_minutes,
       (CAST((2 * CAST(total_minutes * 100 AS HUGEINT) + trips) // (2 * trips) AS DECIMAL(18,2)) * 0.01)::DECIMAL(18,2)
         AS avg_minutes
FROM r
"""

# The date dimension with quarter and ISO week levels.
CALENDAR_HIERARCHY_SQL = f"""
SELECT date_sk, date_key, year, CAST(quarter(date_key) AS INT) AS quarter, month,
       CAST(weekofyear(date_key) AS INT) AS iso_week, CAST(isoyear(date_key) AS INT) AS iso_year
FROM ({DIM_DATE_SQL})
"""

# Rides per start hour on days of each rain class, per ride day.
HOURLY_TRIPS_BY_RAIN_CLASS_SQL = f"""
WITH {WAREHOUSE_CTES_SQL}, s AS ({STAGED_TRIPS_SQL}),
t AS (SELECT CAST(s.started_at AS DATE) AS d, CAST(hour(s.started_at) AS INT) AS hour,
             coalesce(w.weather_condition, 'no_weather') AS weather_condition
      FROM s LEFT JOIN dim_weather w ON CAST(s.started_at AS DATE) = w.date_key),
days AS (SELECT weather_condition, count(DISTINCT d) AS days FROM t GROUP BY weather_condition)
SELECT t.weather_condition, t.hour, count(*)::BIGINT AS trips, days.days::BIGINT AS days,
       count(*) / days.days AS trips_per_day
FROM t JOIN days ON t.weather_condition = days.weather_condition
GROUP BY t.weather_condition, t.hour, days.days
"""


# ---------------------------------------------------------------------------
# Free-form questions over the star schema.

_ROLES = {
    "dim_station": ("start_station_sk", "station_sk"),
    "dim_bike": ("bike_sk", "bike_sk"),
    "dim_user_type": ("user_sk", "user_sk"),
    "dim_weather": ("weather_sk", "weather_sk"),
    "dim_date": ("date_sk", "date_sk"),
}


def star_query(
    wh: dict[str, DataFrame],
    by: list[str],
    where: "F.Column | None" = None,
    where_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Trips and minutes of the fact grouped by any dimension attributes.

    Each name in ``by`` and ``where_columns`` is looked up among the
    dimensions' columns (the start date plays the date dimension); only the
    dimensions that are needed are joined, each broadcast after a size check.
    ``where`` (over those columns) filters the joined rows before aggregation.
    Mean minutes are total minutes over trips.
    """
    fact = wh["fact_trips"]
    needed: dict[str, list[str]] = {}
    for name in dict.fromkeys([*by, *where_columns]):
        owner = next((d for d in _ROLES if d in wh and name in wh[d].columns and name not in fact.columns), None)
        if owner is None and name not in fact.columns:
            raise ValueError(f"no dimension has a column named {name}")
        if owner is not None:
            needed.setdefault(owner, []).append(name)
    joined = fact
    for dim, cols in needed.items():
        fact_key, dim_key = _ROLES[dim]
        side = wh[dim].select(F.col(dim_key).alias(fact_key), *cols)
        joined = joined.join(bounded_broadcast(side), fact_key, "inner")
    if where is not None:
        joined = joined.filter(where)
    agg = joined.groupBy(*by).agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum("total_duration_minutes").cast("decimal(28,2)").alias("total_minutes"),
    )
    hundredths = (F.col("total_minutes") * 100).cast("bigint")
    return agg.withColumn("avg_minutes", hundredths_to_decimal(ratio_half_up(hundredths, F.col("trips"), scale=1)))


def register_views(wh: dict[str, DataFrame]) -> None:
    """Register every warehouse table as a temporary view under its name."""
    for name, df in wh.items():
        df.createOrReplaceTempView(name)


def query_warehouse(wh: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run SQL over the warehouse tables, registered as views under their names."""
    register_views(wh)
    spark = next(iter(wh.values())).sparkSession
    return spark.sql(sql)
