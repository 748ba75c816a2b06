"""Cleaning raw trip records into staged trips.

The staging rules, applied in this order:

1. duration: the wall-clock duration is known and lies in
   ``[min_minutes, max_minutes]`` (both inclusive), dropping false starts and
   bikes that were never returned;
2. required columns: start and end station ids and the end coordinates are
   present;
3. bounding box: the ride starts strictly inside the service area.

Every row is cleaned on its own, so the job is a chain of narrow projections
and filters: no shuffle, and Parquet only reads the columns that are used.
Repeated rows stay repeated; other columns pass through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.functions.nulls import NULL_TOKENS, clean_double, clean_text
from velostar.functions.timestamps import (
    WALLCLOCK_SHAPE,
    duration_micros,
    micros_to_minutes,
    parse_wallclock,
)
from velostar.sources.tables import TRIP_COLUMNS, TRIP_DOUBLE_COLUMNS

REQUIRED_COLUMNS = ("start_station_id", "end_station_id", "end_lat", "end_lng")


@dataclass(frozen=True)
class TripRules:
    """Thresholds of the staging rules (defaults are the service's own)."""

    min_minutes: float = 1.0
    max_minutes: float = 1440.0
    lat_min: float = 40.0
    lat_max: float = 41.5
    lng_min: float = -74.5
    lng_max: float = -73.0
    required: tuple[str, ...] = REQUIRED_COLUMNS
    # The service box tests the start point only; set to also require the end
    # point inside it (an end at (0, 0) otherwise reaches station means).
    box_both_ends: bool = False


DEFAULT_RULES = TripRules()


def normalize_trip_values(df: DataFrame) -> DataFrame:
    """Turn missing-value tokens and NaN into null in the 13 trip columns."""
    cols = []
    for name in df.columns:
        if name in TRIP_DOUBLE_COLUMNS:
            cols.append(clean_double(name).alias(name))
        elif name in TRIP_COLUMNS:
            cols.append(clean_text(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def parse_trip_times(df: DataFrame) -> DataFrame:
    """Parse start and end to ``timestamp_ntz`` and add ``duration_minutes``.

    The two parses are produced by a one-row ``inline`` generator.  Catalyst
    pushes filters through projections by copying the projected expressions
    into the condition, so the rules that test the duration would otherwise
    re-run both regex checks and casts several times per row; a filter on a
    generator's output stays above it, and each timestamp is parsed once.
    """
    others = [c for c in df.columns if c not in ("started_at", "ended_at")]
    parsed = F.struct(
        parse_wallclock("started_at").alias("started_at"),
        parse_wallclock("ended_at").alias("ended_at"),
    )
    return df.select(*others, F.inline(F.array(parsed))).select(
        *df.columns,
        micros_to_minutes(duration_micros("started_at", "ended_at")).alias("duration_minutes"),
    )


def duration_ok(rules: TripRules = DEFAULT_RULES) -> Column:
    """Known duration within the inclusive bounds (a null duration fails)."""
    d = F.col("duration_minutes")
    return F.coalesce(d.between(F.lit(rules.min_minutes), F.lit(rules.max_minutes)), F.lit(False))


def required_ok(rules: TripRules = DEFAULT_RULES) -> Column:
    """Start and end station ids and end coordinates are present."""
    cond = F.lit(True)
    for name in rules.required:
        cond = cond & F.col(name).isNotNull()
    return cond


def in_box(lat: str, lng: str, rules: TripRules = DEFAULT_RULES) -> Column:
    """Strictly inside the service box; null coordinates are outside."""
    la, lo = F.col(lat), F.col(lng)
    return F.coalesce(
        (la > F.lit(rules.lat_min))
        & (la < F.lit(rules.lat_max))
        & (lo > F.lit(rules.lng_min))
        & (lo < F.lit(rules.lng_max)),
        F.lit(False),
    )


def box_ok(rules: TripRules = DEFAULT_RULES) -> Column:
    """The ride starts (and, if the rules say so, ends) strictly inside the service box."""
    inside = in_box("start_lat", "start_lng", rules)
    return inside & in_box("end_lat", "end_lng", rules) if rules.box_both_ends else inside


def prepare_trips(raw: DataFrame) -> DataFrame:
    """Null tokens and wall-clock parsing: the row shape the rules test."""
    return parse_trip_times(normalize_trip_values(raw))


def clean_trips(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Staged trips: prepared rows passing the three rules, in rule order.

    The output keeps the input's columns in order (the 13 trip columns with
    cleaned values, then any carried columns such as ``source_file``) and
    appends ``duration_minutes``.
    """
    prepared = prepare_trips(raw)
    return prepared.filter(duration_ok(rules)).filter(required_ok(rules)).filter(box_ok(rules))


def cleaning_funnel(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rows remaining after each rule, as ``(step, rule, rows_after)``.

    One aggregation pass counts all four stages at once (map-side partial
    counts, one tiny shuffle), then ``stack`` turns the counts into rows.
    """
    p = prepare_trips(raw)
    s1 = duration_ok(rules)
    s2 = s1 & required_ok(rules)
    s3 = s2 & box_ok(rules)
    counts = p.agg(
        F.count(F.lit(1)).alias("c0"),
        F.count_if(s1).alias("c1"),
        F.count_if(s2).alias("c2"),
        F.count_if(s3).alias("c3"),
    )
    return counts.select(
        F.expr(
            "stack(4, 0, 'raw', c0, 1, 'duration', c1, 2, 'required_columns', c2, "
            "3, 'bounding_box', c3) AS (step, rule, rows_after)"
        )
    ).select(F.col("step").cast("int"), "rule", F.col("rows_after").cast("bigint"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw table ``ride_csv_rows``.

_TOKENS_SQL = ", ".join("'" + t + "'" for t in NULL_TOKENS)
_SHAPE_SQL = WALLCLOCK_SHAPE


def _text_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"


def _double_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def _ts_sql(c: str) -> str:
    # DuckDB reads hour 24 as midnight of the next day; it is not a real time.
    return (
        f"CASE WHEN regexp_full_match({c}, '{_SHAPE_SQL}') AND substr({c}, 12, 2) < '24' "
        f"THEN TRY_CAST({c} AS TIMESTAMP) END AS {c}"
    )


# Raw trip rows with null tokens, parsed times and duration: no rule applied.
PREPARED_TRIPS_SQL = (
    "SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS duration_minutes FROM ("
    "SELECT " + ", ".join(
        _ts_sql(c) if c in ("started_at", "ended_at") else (_double_sql(c) if c in TRIP_DOUBLE_COLUMNS else _text_sql(c))
        for c in TRIP_COLUMNS
    ) + ", source_file FROM ride_csv_rows)"
)

DURATION_RULE_SQL = "duration_minutes IS NOT NULL AND duration_minutes BETWEEN 1 AND 1440"
REQUIRED_RULE_SQL = (
    "start_station_id IS NOT NULL AND end_station_id IS NOT NULL "
    "AND end_lat IS NOT NULL AND end_lng IS NOT NULL"
)
BOX_RULE_SQL = "start_lat > 40.0 AND start_lat < 41.5 AND start_lng > -74.5 AND start_lng < -73.0"

# Staged trips: the prepared rows that pass all three rules.
STAGED_TRIPS_SQL = (
    f"SELECT * FROM ({PREPARED_TRIPS_SQL}) "
    f"WHERE {DURATION_RULE_SQL} AND {REQUIRED_RULE_SQL} AND {BOX_RULE_SQL}"
)

# Rows remaining after each cleaning rule.
CLEANING_FUNNEL_SQL = f"""
WITH p AS ({PREPARED_TRIPS_SQL})
SELECT * FROM (
  SELECT 0::INT AS step, 'raw' AS rule, count(*)::BIGINT AS rows_after FROM p
  UNION ALL SELECT 1, 'duration', count(*) FILTER (WHERE {DURATION_RULE_SQL}) FROM p
  UNION ALL SELECT 2, 'required_columns',
    count(*) FILTER (WHERE {DURATION_RULE_SQL} AND {REQUIRED_RULE_SQL}) FROM p
  UNION ALL SELECT 3, 'bounding_box',
    count(*) FILTER (WHERE {DURATION_RULE_SQL} AND {REQUIRED_RULE_SQL} AND {BOX_RULE_SQL}) FROM p)
"""

# Start-coordinate ranges before and after the box rule.
COORDINATE_BOUNDS_SQL = f"""
WITH p AS ({PREPARED_TRIPS_SQL})
SELECT 'before_box' AS stage, min(start_lat) AS min_lat, max(start_lat) AS max_lat,
       min(start_lng) AS min_lng, max(start_lng) AS max_lng
FROM p WHERE {DURATION_RULE_SQL} AND {REQUIRED_RULE_SQL}
UNION ALL
SELECT 'after_box', min(start_lat), max(start_lat), min(start_lng), max(start_lng)
FROM p WHERE {DURATION_RULE_SQL} AND {REQUIRED_RULE_SQL} AND {BOX_RULE_SQL}
"""
