"""Weather documents: daily history and current-weather polls.

Daily history arrives as JSON documents whose ``daily`` object holds parallel
arrays (``time`` and three measures) paired by position.  Current weather
arrives as one JSON response per poll.  Both are parsed by Spark's JSON and
variant functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("temp_max_celsius", "temp_min_celsius", "precipitation_mm")
# JSON array names of the daily document, in the order of MEASURES.
DAILY_ARRAYS = ("temperature_2m_max", "temperature_2m_min", "precipitation_sum")

_DAILY_SCHEMA = (
    "daily struct<time: array<string>, temperature_2m_max: array<double>, "
    "temperature_2m_min: array<double>, precipitation_sum: array<double>>"
)

LOCATION = "New York"


def single_json(column: str) -> Column:
    """The text as one JSON value; null when it isn't JSON or more text follows the value."""
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(column), F.lit("]")))
    second = F.variant_get(listed, "$[1]", "variant")
    return F.when(second.isNull() & F.try_parse_json(column).isNotNull(), F.variant_get(listed, "$[0]", "variant"))


def daily_observations(docs: DataFrame) -> DataFrame:
    """One row per (document, position): doc_id, fetched_at, date_key and the measures.

    A body that is not JSON, lacks one of the four arrays, or whose arrays
    differ in length fails the job: the check sits on the data path (the
    arrays are only produced through it), so it can never be pruned away.
    """
    parsed = docs.select(
        "doc_id",
        "fetched_at",
        single_json("body").isNotNull().alias("is_json"),
        F.from_json("body", _DAILY_SCHEMA).alias("j"),
    )
    d = F.col("j.daily")
    arrays = [d["time"]] + [d[a] for a in DAILY_ARRAYS]
    n = F.size(d["time"])
    well_formed = F.col("is_json") & d.isNotNull()
    for a in arrays:
        well_formed = well_formed & a.isNotNull() & (F.size(a) == n)
    checked = F.when(well_formed, F.arrays_zip(*arrays)).otherwise(
        F.raise_error(F.concat(F.lit("unreadable daily weather document "), F.col("doc_id").cast("string")))
    )
    rows = parsed.select("doc_id", "fetched_at", F.inline(checked))
    # arrays_zip names its fields after the inputs; rename positionally.
    names = ["date_key", *MEASURES]
    return rows.toDF("doc_id", "fetched_at", *names).filter(F.col("date_key").isNotNull())


def stage_daily_weather(docs: DataFrame) -> DataFrame:
    """One row per date; values from the newest fetch listing it (ties: larger doc_id).

    Repeated documents change nothing, because the pick is a ``max_by`` over
    ``(fetched_at, doc_id)``.  The aggregation is partial on the map side and
    keyed by date, which has a fixed, small number of values.
    """
    obs = daily_observations(docs)
    latest = F.max_by(F.struct(*MEASURES), F.struct("fetched_at", "doc_id")).alias("v")
    return obs.groupBy("date_key").agg(latest).select("date_key", *[F.col("v")[m].alias(m) for m in MEASURES])


def weather_revisions(docs: DataFrame) -> DataFrame:
    """Per (date, measure) whose documents disagree: first and last value and versions.

    Null counts as a value.  The first value is from the earliest fetch and
    the last from the latest, ties going to the larger doc_id in both cases.
    """
    obs = daily_observations(docs)
    long = obs.select(
        "date_key",
        "fetched_at",
        "doc_id",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
        ).alias("m"),
    ).select("date_key", "fetched_at", "doc_id", "m.measure", "m.value")
    agg = long.groupBy("date_key", "measure").agg(
        F.min_by("value", F.struct("fetched_at", (-F.col("doc_id")).alias("neg_id"))).alias("first_value"),
        F.max_by("value", F.struct("fetched_at", "doc_id")).alias("last_value"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("versions"),
    )
    return agg.filter(F.col("versions") > 1).select(
        "date_key", "measure", "first_value", "last_value", F.col("versions").cast("bigint")
    )


def weather_missing_days(staged: DataFrame, first_day: str = "2022-01-01", last_day: str = "2025-12-31") -> DataFrame:
    """Calendar days of the span without a staged row or with a null measure."""
    spark = staged.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("date_key")
    )
    w = staged.select(
        F.to_date("date_key").alias("w_date"),
        F.lit(True).alias("present"),
        sum(F.col(m).isNull().cast("int") for m in MEASURES).alias("nulls"),
    )
    j = days.join(w, days.date_key == w.w_date, "left")
    missing_row = F.col("present").isNull()
    out = j.select(
        "date_key",
        missing_row.alias("missing_row"),
        F.when(missing_row, F.lit(3)).otherwise(F.col("nulls")).cast("int").alias("missing_measures"),
    )
    return out.filter(F.col("missing_measures") > 0)


def parse_polls(polls: DataFrame) -> DataFrame:
    """Every poll with ``good`` and its parsed observation fields.

    A poll is good when the status is 200 and the body is JSON whose
    ``current_weather`` is an object with a text ``time``.
    """
    v = single_json("body")
    cw_type = F.schema_of_variant(F.variant_get(v, "$.current_weather", "variant"))
    time_type = F.schema_of_variant(F.variant_get(v, "$.current_weather.time", "variant"))
    good = (
        (F.col("http_status") == 200)
        & v.isNotNull()
        & F.coalesce(cw_type.startswith("OBJECT"), F.lit(False))
        & F.coalesce(time_type == "STRING", F.lit(False))
    )
    return polls.select(
        "poll_id",
        "polled_at",
        "landed_at",
        "http_status",
        "body",
        good.alias("good"),
        F.try_variant_get(v, "$.current_weather.temperature", "double").alias("temperature_celsius"),
        F.try_variant_get(v, "$.current_weather.windspeed", "double").alias("windspeed_kmh"),
        F.try_variant_get(v, "$.current_weather.time", "string").alias("observation_time"),
    )


def observation_rows(parsed: DataFrame) -> DataFrame:
    """Good polls as observation rows (columns of the current-weather table)."""
    return parsed.filter("good").select(
        "poll_id",
        F.lit(LOCATION).alias("location"),
        "temperature_celsius",
        "windspeed_kmh",
        "observation_time",
        "polled_at",
    )


def quarantined_polls(parsed: DataFrame) -> DataFrame:
    """Polls that are not status 200 with readable JSON, kept for inspection."""
    return parsed.filter(~F.col("good")).select("poll_id", "polled_at", "landed_at", "http_status", "body")


def reject_reason() -> Column:
    """Why a poll that is not good was rejected: its status, its text, or what the text lacks."""
    return (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), "status")
        .when(single_json("body").isNull(), "not_json")
        .otherwise("no_observation")
    )


def current_observations(polls: DataFrame) -> DataFrame:
    """One row per good poll_id (repeated landed rows are copies)."""
    return observation_rows(parse_polls(polls)).dropDuplicates(["poll_id"])


def poll_latency(polls: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per day of polling: polls, polls landed more than ``late_after_seconds``
    after they were made, and the longest delay in seconds (copies count once)."""
    distinct = polls.select("poll_id", "polled_at", "landed_at").dropDuplicates(["poll_id"])
    # The difference of two ntz values is an exact interval, independent of any zone.
    delay_s = (F.col("landed_at") - F.col("polled_at")).cast("decimal(18,6)").cast("double")
    return distinct.groupBy(F.to_date("polled_at").alias("poll_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("polls"),
        F.count_if(delay_s > F.lit(late_after_seconds)).cast("bigint").alias("late_polls"),
        F.max(delay_s).alias("max_delay_seconds"),
    )


def earliest_observation_per_time(observations: DataFrame) -> DataFrame:
    """One row per observation_time from the poll with the earliest polled_at
    (ties to the smaller poll_id)."""
    pick = F.min_by(
        F.struct("location", "temperature_celsius", "windspeed_kmh", "polled_at"),
        F.struct("polled_at", "poll_id"),
    ).alias("v")
    return observations.groupBy("observation_time").agg(pick).select(
        "observation_time", "v.location", "v.temperature_celsius", "v.windspeed_kmh", "v.polled_at"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``weather_docs`` and ``weather_polls``.

# One row per (document, position) of the daily arrays.
DAILY_OBSERVATIONS_SQL = """
SELECT doc_id, fetched_at, t[i] AS date_key, mx[i] AS temp_max_celsius,
       mn[i] AS temp_min_celsius, pr[i] AS precipitation_mm
FROM (
  SELECT doc_id, fetched_at, t, mx, mn, pr, unnest(generate_series(1, len(t))) AS i
  FROM (
    SELECT doc_id, fetched_at,
           json_extract_string(body, '$.daily.time[*]') AS t,
           list_transform(json_extract(body, '$.daily.temperature_2m_max[*]'), lambda x: TRY_CAST(x AS DOUBLE)) AS mx,
           list_transform(json_extract(body, '$.daily.temperature_2m_min[*]'), lambda x: TRY_CAST(x AS DOUBLE)) AS mn,
           list_transform(json_extract(body, '$.daily.precipitation_sum[*]'), lambda x: TRY_CAST(x AS DOUBLE)) AS pr
    FROM weather_docs))
WHERE t[i] IS NOT NULL
"""

# Staged daily weather: per date, the values of the newest fetch listing it.
STAGED_DAILY_WEATHER_SQL = f"""
SELECT date_key, temp_max_celsius, temp_min_celsius, precipitation_mm FROM (
  SELECT *, row_number() OVER (PARTITION BY date_key ORDER BY fetched_at DESC, doc_id DESC) AS rn
  FROM ({DAILY_OBSERVATIONS_SQL}))
WHERE rn = 1
"""

# Dates and measures whose fetched values disagree.
WEATHER_REVISIONS_SQL = f"""
WITH o AS ({DAILY_OBSERVATIONS_SQL}),
l AS (
  SELECT date_key, fetched_at, doc_id, 'temp_max_celsius' AS measure, temp_max_celsius AS value FROM o
  UNION ALL SELECT date_key, fetched_at, doc_id, 'temp_min_celsius', temp_min_celsius FROM o
  UNION ALL SELECT date_key, fetched_at, doc_id, 'precipitation_mm', precipitation_mm FROM o),
r AS (
  SELECT *, row_number() OVER (PARTITION BY date_key, measure ORDER BY fetched_at ASC, doc_id DESC) AS f,
            row_number() OVER (PARTITION BY date_key, measure ORDER BY fetched_at DESC, doc_id DESC) AS b
  FROM l)
SELECT date_key, measure,
       max(value) FILTER (WHERE f = 1) AS first_value,
       max(value) FILTER (WHERE b = 1) AS last_value,
       (count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END))::BIGINT AS versions
FROM r GROUP BY date_key, measure
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
"""

# Days of 2022-2025 with no staged row or a missing measure.
WEATHER_MISSING_DAYS_SQL = f"""
WITH d AS (SELECT CAST(x AS DATE) AS date_key FROM generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(x)),
w AS ({STAGED_DAILY_WEATHER_SQL})
SELECT d.date_key, w.date_key IS NULL AS missing_row,
       CASE WHEN w.date_key IS NULL THEN 3 ELSE
         (w.temp_max_celsius IS NULL)::INT + (w.temp_min_celsius IS NULL)::INT + (w.precipitation_mm IS NULL)::INT
       END::INT AS missing_measures
FROM d LEFT JOIN w ON d.date_key = CAST(w.date_key AS DATE)
WHERE w.date_key IS NULL OR w.temp_max_celsius IS NULL OR w.temp_min_celsius IS NULL OR w.precipitation_mm IS NULL
"""

# Rounded statistics of each staged weather measure.
DESCRIBE_WEATHER_SQL = f"""
WITH w AS ({STAGED_DAILY_WEATHER_SQL}),
l AS (
  SELECT 'temp_max_celsius' AS measure, temp_max_celsius AS v FROM w
  UNION ALL SELECT 'temp_min_celsius', temp_min_celsius FROM w
  UNION ALL SELECT 'precipitation_mm', precipitation_mm FROM w)
SELECT measure, count(v)::BIGINT AS count, round(avg(v), 2) AS mean, round(stddev_samp(v), 2) AS stddev,
       round(min(v), 2) AS min, round(quantile_cont(v, 0.25), 2) AS q25, round(quantile_cont(v, 0.5), 2) AS q50,
       round(quantile_cont(v, 0.75), 2) AS q75, round(max(v), 2) AS max
FROM l GROUP BY measure
"""

_GOOD_POLL_SQL = (
    "http_status = 200 AND json_valid(body) "
    "AND json_type(body, '$.current_weather') = 'OBJECT' "
    "AND json_type(body, '$.current_weather.time') = 'VARCHAR'"
)

# Rejected polls with the reason, one per poll_id.
REJECTED_POLLS_SQL = f"""
SELECT DISTINCT poll_id, polled_at, landed_at, http_status, body,
       CASE WHEN http_status <> 200 THEN 'status' WHEN NOT json_valid(body) THEN 'not_json' ELSE 'no_observation' END AS reason
FROM weather_polls WHERE NOT coalesce({_GOOD_POLL_SQL}, false)
"""

# Good polls as observation rows, one per poll_id.
CURRENT_OBSERVATIONS_SQL = f"""
SELECT DISTINCT poll_id, 'New York' AS location,
       TRY_CAST(json_extract(body, '$.current_weather.temperature') AS DOUBLE) AS temperature_celsius,
       TRY_CAST(json_extract(body, '$.current_weather.windspeed') AS DOUBLE) AS windspeed_kmh,
       json_extract_string(body, '$.current_weather.time') AS observation_time,
       polled_at
FROM weather_polls WHERE {_GOOD_POLL_SQL}
"""

# Polls per day, polls landed over an hour late and the longest delay.
POLL_LATENCY_SQL = """
SELECT CAST(polled_at AS DATE) AS poll_date, count(*)::BIGINT AS polls,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(polled_at) > 3600000000)::BIGINT AS late_polls,
       max(epoch_us(landed_at) - epoch_us(polled_at)) / 1e6 AS max_delay_seconds
FROM (SELECT DISTINCT poll_id, polled_at, landed_at FROM weather_polls)
GROUP BY 1
"""

# One observation per observation time: the earliest good poll, ties to the smaller id.
EARLIEST_OBSERVATION_SQL = f"""
SELECT observation_time, location, temperature_celsius, windspeed_kmh, polled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY observation_time ORDER BY polled_at, poll_id) AS rn
  FROM ({CURRENT_OBSERVATIONS_SQL}))
WHERE rn = 1
"""
