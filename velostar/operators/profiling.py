"""Profiles of raw and staged trips: when, where, how long and how clean.

All profiles are single-pass aggregations with map-side partial aggregation,
so a station or hour holding a large share of the rides never concentrates
raw rows in one task; only per-partition partial counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.calendar import weekday_label, weekday_monday0
from velostar.functions.measures import haversine_km, ratio_half_up
from velostar.functions.nulls import NULL_TOKENS, is_missing
from velostar.functions.timestamps import parse_wallclock
from velostar.operators.cleaning import (
    PREPARED_TRIPS_SQL,
    STAGED_TRIPS_SQL,
    DEFAULT_RULES,
    TripRules,
    box_ok,
    duration_ok,
    in_box,
    prepare_trips,
    required_ok,
)


def _count(name: str = "trips") -> "F.Column":
    return F.count(F.lit(1)).cast("bigint").alias(name)


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Rides per wall-clock start hour; hours without rides are absent."""
    return trips.groupBy(F.hour("started_at").cast("int").alias("hour")).agg(_count())


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Rides per start weekday (Monday = 0) with its short label."""
    counts = trips.groupBy(weekday_monday0("started_at").alias("weekday")).agg(_count())
    return counts.select("weekday", weekday_label("weekday").alias("label"), "trips")


def weekday_hour_matrix(trips: DataFrame) -> DataFrame:
    """Rides per (weekday, start hour) pair that has rides."""
    return trips.groupBy(
        weekday_monday0("started_at").alias("weekday"), F.hour("started_at").cast("int").alias("hour")
    ).agg(_count())


def start_point_density(trips: DataFrame, cell: float = 0.001) -> DataFrame:
    """Rides per grid cell of ``cell`` degrees around their start point."""
    return trips.groupBy(
        F.floor(F.col("start_lat") / F.lit(cell)).cast("bigint").alias("cell_lat"),
        F.floor(F.col("start_lng") / F.lit(cell)).cast("bigint").alias("cell_lng"),
    ).agg(_count())


def top_start_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """Busiest start stations by exact name text (a renamed station is split)."""
    counts = trips.filter(F.col("start_station_name").isNotNull()).groupBy("start_station_name").agg(_count())
    top = counts.orderBy(F.desc("trips"), F.asc("start_station_name")).limit(k)
    # The rank is numbered over the k rows that are left.
    w = Window.orderBy(F.desc("trips"), F.asc("start_station_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "start_station_name", "trips")


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Starts, ends and net bikes gained per station id (one scan of both ends)."""
    ends = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("s"), F.lit(1).alias("e")),
            )
        )
    ).filter(F.col("station_id").isNotNull())
    agg = ends.groupBy("station_id").agg(
        F.sum("s").cast("bigint").alias("starts"), F.sum("e").cast("bigint").alias("ends")
    )
    return agg.withColumn("net", F.col("ends") - F.col("starts"))


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    """Per station and day: rides starting there that day, rides ending there
    that day (by end date) and the net bikes gained, for daily rebalancing."""
    ends = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("date_key"),
                         F.lit(1).alias("s"), F.lit(0).alias("e")),
                F.struct(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("date_key"),
                         F.lit(0).alias("s"), F.lit(1).alias("e")),
            )
        )
    ).filter(F.col("station_id").isNotNull())
    agg = ends.groupBy("station_id", "date_key").agg(
        F.sum("s").cast("bigint").alias("starts"), F.sum("e").cast("bigint").alias("ends")
    )
    return agg.withColumn("net", F.col("ends") - F.col("starts"))


def rides_by_bike_type_and_hour(trips: DataFrame) -> DataFrame:
    """Staged rides per bike type and start hour, to compare when each type is used."""
    return (
        trips.filter(F.col("rideable_type").isNotNull())
        .groupBy("rideable_type", F.hour("started_at").cast("int").alias("hour"))
        .agg(_count())
    )


def station_weekday_profile(trips: DataFrame) -> DataFrame:
    """Per start station, weekday and hour: rides and their share of the station's rides.

    Rides are first reduced to at most 168 rows per station, so the share's
    per-station window never holds more than that, however busy a station is.
    """
    counts = trips.filter(F.col("start_station_id").isNotNull()).groupBy(
        "start_station_id",
        weekday_monday0("started_at").alias("weekday"),
        F.hour("started_at").cast("int").alias("hour"),
    ).agg(_count())
    station_total = F.sum("trips").over(Window.partitionBy("start_station_id"))
    return counts.withColumn("share", F.col("trips") / station_total)


def station_pair_flows(trips: DataFrame) -> DataFrame:
    """Trips and mean minutes per (start station, end station) pair: the origin-destination matrix."""
    return (
        trips.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(_count(), F.avg("duration_minutes").alias("avg_minutes"))
    )


def trip_distance(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Great-circle km per ride; null when the end point is outside the service box."""
    dist = F.when(in_box("end_lat", "end_lng", rules), haversine_km("start_lat", "start_lng", "end_lat", "end_lng"))
    return trips.select("ride_id", "started_at", dist.alias("distance_km"))


def coordinate_bounds(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Start coordinate ranges before and after the box rule (one pass)."""
    p = prepare_trips(raw)
    before = duration_ok(rules) & required_ok(rules)
    after = before & box_ok(rules)
    aggs = []
    for tag, cond in (("b", before), ("a", after)):
        aggs += [
            F.min(F.when(cond, F.col("start_lat"))).alias(f"{tag}_min_lat"),
            F.max(F.when(cond, F.col("start_lat"))).alias(f"{tag}_max_lat"),
            F.min(F.when(cond, F.col("start_lng"))).alias(f"{tag}_min_lng"),
            F.max(F.when(cond, F.col("start_lng"))).alias(f"{tag}_max_lng"),
        ]
    r = p.agg(*aggs)
    return r.select(
        F.expr(
            "stack(2, 'before_box', b_min_lat, b_max_lat, b_min_lng, b_max_lng, "
            "'after_box', a_min_lat, a_max_lat, a_min_lng, a_max_lng) "
            "AS (stage, min_lat, max_lat, min_lng, max_lng)"
        )
    )


def station_consistency(trips: DataFrame) -> DataFrame:
    """Per start station id: distinct names, distinct latitudes and first name."""
    named = F.col("start_station_name").isNotNull()
    first = F.min(F.when(named, F.struct("started_at", "ride_id", "start_station_name")))
    return (
        trips.filter(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id")
        .agg(
            F.count_distinct("start_station_name").cast("bigint").alias("n_names"),
            F.count_distinct("start_lat").cast("bigint").alias("n_lats"),
            first["start_station_name"].alias("first_name"),
        )
    )


def renamed_stations(trips: DataFrame) -> DataFrame:
    """Start stations seen under more than one name, with the sorted names."""
    names = (
        trips.filter(F.col("start_station_id").isNotNull() & F.col("start_station_name").isNotNull())
        .select("start_station_id", "start_station_name")
        .distinct()
    )
    per = names.groupBy("start_station_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_names"),
        F.sort_array(F.collect_list("start_station_name")).alias("names"),
    )
    return per.filter(F.col("n_names") > 1)


def top_jitter_stations(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` start stations with the most distinct recorded latitudes."""
    c = station_consistency(trips).select("start_station_id", "n_lats")
    top = c.orderBy(F.desc("n_lats"), F.asc("start_station_id")).limit(k)
    # The rank is numbered over the k rows that are left.
    w = Window.orderBy(F.desc("n_lats"), F.asc("start_station_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "start_station_id", "n_lats")


def category_counts(trips: DataFrame, columns: tuple[str, ...] = ("rideable_type", "member_casual")) -> DataFrame:
    """Rides per non-null value of each category column, in one scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("value")) for c in columns])
    return (
        trips.select(F.inline(pairs))
        .filter(F.col("value").isNotNull())
        .groupBy("category", "value")
        .agg(_count())
    )


def rider_type_share(trips: DataFrame) -> DataFrame:
    """Share of rides per rider type in percent, one decimal, exact halves up."""
    counts = trips.filter(F.col("member_casual").isNotNull()).groupBy("member_casual").agg(_count())
    # The window spans the handful of rider-type rows left after the aggregate.
    total = F.sum("trips").over(Window.partitionBy())
    tenths = ratio_half_up(F.col("trips"), total, scale=1000)
    return counts.select("member_casual", "trips", (tenths / F.lit(10.0)).alias("share_pct"))


def duration_histogram(trips: DataFrame, below: float = 60.0, bins: int = 30) -> DataFrame:
    """Equal-width histogram of durations under ``below`` between observed min and max.

    The bounds are one small aggregate; the bin counts a second pass.  Every
    bin appears, empty ones with 0.
    """
    spark = trips.sparkSession
    kept = trips.select("duration_minutes").filter(F.col("duration_minutes") < F.lit(below))
    lo, hi = kept.agg(F.min("duration_minutes"), F.max("duration_minutes")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, trips bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("duration_minutes") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = kept.groupBy(b.alias("bin")).agg(_count())
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return edges.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
    )


def station_preview(dim_station_df: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` stations by name (nulls last), then id."""
    return dim_station_df.orderBy(F.asc_nulls_last("station_name"), F.asc("station_id")).limit(k)


# ------------------------------------------------------------ raw-row profiles


def source_row_counts(raw: DataFrame) -> DataFrame:
    """Raw records per source file, repeated rows each counting."""
    return raw.groupBy("source_file").agg(_count("rows"))


def repeated_ride_ids(raw: DataFrame) -> DataFrame:
    """Ride ids on more than one raw row: copies, distinct variants and files.

    First a narrow count of ride ids finds the repeated ones (only the id
    column is shuffled); then just their rows are compared, each by a digest of
    all its values, nulls included, so no whole row is shuffled.  The repeated set
    is joined without a broadcast hint so adaptive execution can broadcast it
    when it measures it small, and shuffle otherwise.
    """
    ids = raw.filter(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(F.count(F.lit(1)).alias("copies"))
    repeated = ids.filter(F.col("copies") > 1)
    # Adding zero makes the two zeros of floating point one value, as grouping does.
    fields = [(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in raw.dtypes]
    values = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    rows = raw.select("ride_id", "source_file", F.sha2(values, 256).alias("digest"))
    rows = rows.join(repeated.select("ride_id"), "ride_id", "left_semi")
    variants = rows.groupBy("ride_id", "source_file", "digest").agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy("ride_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("variants"),
        F.count_distinct("source_file").cast("bigint").alias("files"),
    )
    return per_id


def late_trip_rows(raw: DataFrame) -> DataFrame:
    """Rows carried by a monthly file other than their start month, per file."""
    started = parse_wallclock("started_at")
    ym = F.regexp_extract("source_file", r"JC-(\d{6})", 1)
    file_idx = F.when(ym != "", ym.substr(1, 4).cast("int") * 12 + ym.substr(5, 2).cast("int"))
    start_idx = F.year(started) * 12 + F.month(started)
    d = raw.select("source_file", (file_idx - start_idx).alias("lag")).filter(
        F.col("lag").isNotNull() & (F.col("lag") != 0)
    )
    return d.groupBy("source_file").agg(
        F.count_if(F.col("lag") > 0).cast("bigint").alias("late_rows"),
        F.count_if(F.col("lag") < 0).cast("bigint").alias("early_rows"),
        F.coalesce(F.max(F.when(F.col("lag") > 0, F.col("lag"))), F.lit(0)).cast("int").alias("max_months_late"),
    )


def _missing_counts(raw: DataFrame, present: bool = False) -> DataFrame:
    """One row: the missing (or present) value count of every column, in one pass."""
    types = dict((f.name, f.dataType.simpleString()) for f in raw.schema.fields)
    if present:
        return raw.agg(*[F.count_if(~is_missing(c, types[c])).alias(c) for c in raw.columns])
    return raw.agg(*[F.count_if(is_missing(c, types[c])).alias(c) for c in raw.columns])


def _column_rows(raw: DataFrame, counts: DataFrame, value: str) -> DataFrame:
    fields = raw.schema.fields
    spark = raw.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string",
    )
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("bigint").alias(value))
                      for f in fields])
        ).alias("c")
    ).select("c.*")
    return meta.join(stacked, "column_name")


def schema_profile(raw: DataFrame) -> DataFrame:
    """Per column: position, name, stored type and present (non-missing) values."""
    rows = _column_rows(raw, _missing_counts(raw, present=True), "non_null")
    return rows.select("position", "column_name", "data_type", "non_null")


def null_counts(raw: DataFrame) -> DataFrame:
    """Per column: missing values (null, NaN or a null token) and whether any."""
    rows = _column_rows(raw, _missing_counts(raw), "missing")
    return rows.select("column_name", "missing", (F.col("missing") > 0).alias("any_missing"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``ride_csv_rows``.

_S = f"WITH s AS ({STAGED_TRIPS_SQL})"
_ISO_WEEKDAY = "CAST(isodow(started_at) - 1 AS INT)"

# Staged rides per start hour.
TRIPS_BY_HOUR_SQL = f"{_S} SELECT CAST(hour(started_at) AS INT) AS hour, count(*)::BIGINT AS trips FROM s GROUP BY 1"

# Staged rides per start weekday, Monday = 0.
TRIPS_BY_WEEKDAY_SQL = f"""{_S}
SELECT weekday, ['Mo', 'Di', 'Mi', 'Do', 'Fr', 'Sa', 'So'][weekday + 1] AS label, trips
FROM (SELECT {_ISO_WEEKDAY} AS weekday, count(*)::BIGINT AS trips FROM s GROUP BY 1)
"""

# Staged rides per weekday and start hour.
WEEKDAY_HOUR_MATRIX_SQL = f"""{_S}
SELECT {_ISO_WEEKDAY} AS weekday, CAST(hour(started_at) AS INT) AS hour, count(*)::BIGINT AS trips
FROM s GROUP BY 1, 2
"""

# Staged start points per 0.001-degree cell.
START_POINT_DENSITY_SQL = f"""{_S}
SELECT CAST(floor(start_lat / 0.001) AS BIGINT) AS cell_lat, CAST(floor(start_lng / 0.001) AS BIGINT) AS cell_lng,
       count(*)::BIGINT AS trips
FROM s GROUP BY 1, 2
"""

# The ten busiest start station names.
TOP_START_STATIONS_SQL = f"""{_S}
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_name) AS INT) AS rank, start_station_name, trips
FROM (SELECT start_station_name, count(*)::BIGINT AS trips FROM s WHERE start_station_name IS NOT NULL GROUP BY 1)
ORDER BY trips DESC, start_station_name LIMIT 10
"""

# Starts, ends and net gain per station.
STATION_NET_FLOW_SQL = f"""{_S},
e AS (SELECT start_station_id AS station_id, 1 AS st, 0 AS en FROM s WHERE start_station_id IS NOT NULL
      UNION ALL SELECT end_station_id, 0, 1 FROM s WHERE end_station_id IS NOT NULL)
SELECT station_id, sum(st)::BIGINT AS starts, sum(en)::BIGINT AS ends, (sum(en) - sum(st))::BIGINT AS net
FROM e GROUP BY station_id
"""

# Starts, ends and net gain per station and day.
STATION_DAILY_NET_FLOW_SQL = f"""{_S},
e AS (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS date_key, 1 AS st, 0 AS en FROM s
      WHERE start_station_id IS NOT NULL
      UNION ALL SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM s WHERE end_station_id IS NOT NULL)
SELECT station_id, date_key, sum(st)::BIGINT AS starts, sum(en)::BIGINT AS ends, (sum(en) - sum(st))::BIGINT AS net
FROM e GROUP BY station_id, date_key
"""

# Staged rides per bike type and start hour.
RIDES_BY_BIKE_TYPE_AND_HOUR_SQL = f"""{_S}
SELECT rideable_type, CAST(hour(started_at) AS INT) AS hour, count(*)::BIGINT AS trips
FROM s WHERE rideable_type IS NOT NULL GROUP BY 1, 2
"""

# Rides per start station, weekday and hour, with their share of the station's rides.
STATION_WEEKDAY_PROFILE_SQL = f"""{_S}
SELECT *, trips / sum(trips) OVER (PARTITION BY start_station_id) AS share FROM (
  SELECT start_station_id, {_ISO_WEEKDAY} AS weekday, CAST(hour(started_at) AS INT) AS hour,
         count(*)::BIGINT AS trips
  FROM s WHERE start_station_id IS NOT NULL GROUP BY 1, 2, 3)
"""

# Trips and mean minutes per start and end station pair.
STATION_PAIR_FLOWS_SQL = f"""{_S}
SELECT start_station_id, end_station_id, count(*)::BIGINT AS trips, avg(duration_minutes) AS avg_minutes
FROM s WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2
"""

# Haversine distance per staged ride; null for an end point outside the box.
TRIP_DISTANCE_SQL = f"""{_S}
SELECT ride_id, started_at,
  CASE WHEN end_lat > 40.0 AND end_lat < 41.5 AND end_lng > -74.5 AND end_lng < -73.0 THEN
    2 * 6371.0 * asin(sqrt(pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
      + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin((radians(end_lng) - radians(start_lng)) / 2), 2)))
  END AS distance_km
FROM s
"""

# Per start station: distinct names, distinct latitudes, first recorded name.
STATION_CONSISTENCY_SQL = f"""{_S},
f AS (SELECT start_station_id, start_station_name AS first_name FROM (
        SELECT start_station_id, start_station_name,
               row_number() OVER (PARTITION BY start_station_id
                                  ORDER BY started_at, ride_id NULLS FIRST, start_station_name) AS rn
        FROM s WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL) WHERE rn = 1)
SELECT g.start_station_id, g.n_names, g.n_lats, f.first_name FROM (
  SELECT start_station_id, count(DISTINCT start_station_name)::BIGINT AS n_names,
         count(DISTINCT start_lat)::BIGINT AS n_lats
  FROM s WHERE start_station_id IS NOT NULL GROUP BY 1) g
LEFT JOIN f ON g.start_station_id = f.start_station_id
"""

# Start stations recorded under more than one name.
RENAMED_STATIONS_SQL = f"""{_S}
SELECT start_station_id, count(*)::BIGINT AS n_names, list_sort(list(start_station_name)) AS names
FROM (SELECT DISTINCT start_station_id, start_station_name FROM s
      WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL)
GROUP BY start_station_id HAVING count(*) > 1
"""

# The five start stations with the most distinct latitudes.
TOP_JITTER_STATIONS_SQL = f"""{_S}
SELECT CAST(row_number() OVER (ORDER BY n_lats DESC, start_station_id) AS INT) AS rank, start_station_id, n_lats
FROM (SELECT start_station_id, count(DISTINCT start_lat)::BIGINT AS n_lats FROM s
      WHERE start_station_id IS NOT NULL GROUP BY 1)
ORDER BY n_lats DESC, start_station_id LIMIT 5
"""

# Staged rides per bike type and per rider type.
CATEGORY_COUNTS_SQL = f"""{_S}
SELECT 'rideable_type' AS category, rideable_type AS value, count(*)::BIGINT AS trips FROM s
WHERE rideable_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'member_casual', member_casual, count(*)::BIGINT FROM s WHERE member_casual IS NOT NULL GROUP BY 2
"""

# Percent share of staged rides per rider type.
RIDER_TYPE_SHARE_SQL = f"""{_S}
SELECT member_casual, trips, ((2000 * trips + total) // (2 * total)) / 10.0 AS share_pct
FROM (SELECT member_casual, count(*)::BIGINT AS trips, sum(count(*)) OVER () AS total
      FROM s WHERE member_casual IS NOT NULL GROUP BY 1)
"""

# Histogram of durations under 60 minutes in 30 bins.
DURATION_HISTOGRAM_SQL = f"""{_S},
k AS (SELECT duration_minutes AS x FROM s WHERE duration_minutes < 60),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM k),
c AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / 30)) + 1, 30) AS INT) AS bin, count(*) AS n FROM k, b GROUP BY 1)
SELECT g.i::INT AS bin, lo + (g.i - 1) * ((hi - lo) / 30) AS bin_lo, lo + g.i * ((hi - lo) / 30) AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS trips
FROM b, range(1, 31) g(i) LEFT JOIN c ON c.bin = g.i
WHERE b.lo IS NOT NULL
"""

# Raw records per source file.
SOURCE_ROW_COUNTS_SQL = "SELECT source_file, count(*)::BIGINT AS rows FROM ride_csv_rows GROUP BY 1"

# Ride ids carried by more than one raw record.
REPEATED_RIDE_IDS_SQL = """
SELECT ride_id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS variants, count(DISTINCT source_file)::BIGINT AS files
FROM (SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name,
             end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual, source_file, count(*) AS n
      FROM ride_csv_rows WHERE ride_id IS NOT NULL GROUP BY ALL)
GROUP BY ride_id HAVING sum(n) > 1
"""

# Rows carried by a file of another month than their start, per file.
LATE_TRIP_ROWS_SQL = f"""
WITH p AS ({PREPARED_TRIPS_SQL}),
d AS (SELECT source_file,
             CAST(substr(regexp_extract(source_file, 'JC-([0-9]{{6}})', 1), 1, 4) AS INT) * 12
             + CAST(substr(regexp_extract(source_file, 'JC-([0-9]{{6}})', 1), 5, 2) AS INT)
             - (year(started_at) * 12 + month(started_at)) AS lag
      FROM p WHERE started_at IS NOT NULL)
SELECT source_file, count(*) FILTER (WHERE lag > 0)::BIGINT AS late_rows,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS early_rows,
       coalesce(max(lag) FILTER (WHERE lag > 0), 0)::INT AS max_months_late
FROM d WHERE lag <> 0 GROUP BY source_file
"""

_TOKEN_LIST_SQL = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def _missing_sql(c: str, kind: str) -> str:
    if kind == "double":
        return f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))"
    return f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_TOKEN_LIST_SQL}))"


_RAW_KINDS = [(c, "double" if c in ("start_lat", "start_lng", "end_lat", "end_lng") else "string")
              for c in ("ride_id", "rideable_type", "started_at", "ended_at", "start_station_name",
                        "start_station_id", "end_station_name", "end_station_id", "start_lat", "start_lng",
                        "end_lat", "end_lng", "member_casual", "source_file")]

# Missing values per raw column.
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_missing_sql(c, k)}::BIGINT AS missing, {_missing_sql(c, k)} > 0 AS any_missing "
    f"FROM ride_csv_rows"
    for c, k in _RAW_KINDS
)

# Position, stored type and present values per raw column.
SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INT AS position, '{c}' AS column_name, '{k}' AS data_type, "
    f"(count(*) - {_missing_sql(c, k)})::BIGINT AS non_null FROM ride_csv_rows"
    for i, (c, k) in enumerate(_RAW_KINDS)
)


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)
