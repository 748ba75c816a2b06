"""Sizing the fleet and its docks: bikes in use, stock per station, and rides that ended off the docks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.measures import haversine_km
from velostar.functions.timestamps import MICROS_PER_MINUTE, duration_micros
from velostar.operators.cleaning import BOX_RULE_SQL, DEFAULT_RULES, DURATION_RULE_SQL, PREPARED_TRIPS_SQL, STAGED_TRIPS_SQL, TripRules
from velostar.operators.cleaning import box_ok, duration_ok, in_box, prepare_trips
from velostar.operators.joins import bounded_broadcast
from velostar.operators.rebalancing import docks_over_time, space_cell
from velostar.operators.versions import UNIQUE_TRIPS_SQL

STATION_IDS = ("start_station_id", "end_station_id")


def bikes_in_use(trips: DataFrame) -> DataFrame:
    """Per date: the most bikes out at one moment, the earliest such moment, and the minutes ridden.

    A ride is out until just before it ends, and counts on every date it touches.  Changes
    are added up per moment, then per hour, so the running count of a busy date is worked
    out hour by hour and not in one task.
    """
    last_moment = F.col("ended_at") - F.expr("INTERVAL '0.000001' SECOND")
    dates = F.explode(F.sequence(F.to_date("started_at"), F.to_date(last_moment))).alias("date_key")
    midnight = F.col("date_key").cast("timestamp_ntz")
    next_midnight = midnight + F.expr("INTERVAL 1 DAY")
    out = trips.select("started_at", "ended_at", dates).select(
        "date_key", F.greatest("started_at", midnight).alias("taken"), F.least("ended_at", next_midnight).alias("returned")
    )
    changes = out.select("date_key", F.inline(F.array(
        F.struct(F.col("taken").alias("moment"), F.lit(1).alias("change"), duration_micros("taken", "returned").alias("used")),
        F.struct(F.col("returned").alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("used")),
    ))).filter(F.col("moment") < next_midnight)
    moments = changes.groupBy("date_key", F.hour("moment").alias("hour"), "moment").agg(
        F.sum("change").alias("change"), F.sum("used").alias("used")
    )
    earlier = Window.partitionBy("date_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("date_key", F.hour("moment").alias("hour")).agg(F.sum("change").alias("hour_change")).select(
        "date_key", "hour", F.coalesce(F.sum("hour_change").over(earlier), F.lit(0)).alias("before")
    )
    so_far = F.sum("change").over(Window.partitionBy("date_key", "hour").orderBy("moment"))
    counted = moments.withColumn("so_far", so_far).join(hours, ["date_key", "hour"]).withColumn("out", F.col("so_far") + F.col("before"))
    return counted.groupBy("date_key").agg(
        F.max("out").cast("bigint").alias("max_out"),
        F.min_by("moment", F.struct(-F.col("out"), "moment")).alias("peak_at"),
        (F.sum("used") / float(MICROS_PER_MINUTE)).alias("minutes_out"),
    )


def station_stock_plan(trips: DataFrame, capacity: DataFrame, percent: int = 95) -> DataFrame:
    """Bikes and free docks that a station needs at midnight to last through so many days in a hundred.

    A date's dip is how far the balance of bikes brought and taken falls below that of
    midnight, its rise how far it gets above it.  The balance runs per station and date.
    """
    changes = trips.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("moment"), F.lit(-1).alias("change")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("moment"), F.lit(1).alias("change")),
    ))).filter(F.col("station_id").isNotNull())
    day = F.to_date("moment").alias("date_key")
    moments = changes.groupBy("station_id", day, "moment").agg(F.sum("change").alias("change"))
    balance = F.sum("change").over(Window.partitionBy("station_id", "date_key").orderBy("moment"))
    days = moments.withColumn("balance", balance).groupBy("station_id", "date_key").agg(
        F.greatest(-F.min("balance"), F.lit(0)).alias("dip"), F.greatest(F.max("balance"), F.lit(0)).alias("rise")
    )
    # From here on there is at most one row per station and date.
    ranked = days.select("station_id", "dip", "rise", *[
        F.row_number().over(Window.partitionBy("station_id").orderBy(c)).alias(f"{c}_rank") for c in ("dip", "rise")
    ], F.count("*").over(Window.partitionBy("station_id")).alias("days"))
    wanted = F.ceil(F.col("days") * percent / 100)
    needs = ranked.groupBy("station_id", "days").agg(
        F.max(F.when(F.col("dip_rank") == wanted, F.col("dip"))).cast("bigint").alias("bikes_needed"),
        F.max(F.when(F.col("rise_rank") == wanted, F.col("rise"))).cast("bigint").alias("free_docks_needed"),
    )
    last_day = F.lit(trips.agg(F.to_date(F.max("started_at"))).first()[0])
    holds = (F.col("valid_from") <= last_day) & (F.col("valid_before").isNull() | (F.col("valid_before") > last_day))
    docks = docks_over_time(capacity).filter(holds).select("station_id", "docks")
    return needs.join(bounded_broadcast(docks), "station_id", "left").select(
        "station_id", "days", "bikes_needed", "free_docks_needed", "docks",
        (F.col("docks") >= F.col("bikes_needed") + F.col("free_docks_needed")).alias("enough"),
    )


def stations_by_cell(positions: DataFrame, within_m: int) -> DataFrame:
    """Per cube of space, the stations that a point in it can have within so many metres."""
    around = positions.select("station_id", "lat", "lng", *space_cell("lat", "lng", within_m + 1.0))
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    return around.groupBy(*"xyz").agg(F.collect_list(F.struct("station_id", "lat", "lng")).alias("stations"))


def recover_off_dock_rides(raw: DataFrame, cells: DataFrame, within_m: int = 200, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Rides dropped only for a missing station id, with the nearest station at that end.

    ``cells`` is the written result of ``stations_by_cell``.  Rides without a station near
    enough stay out.  A ride looks through the short list of its own cube, so rides are
    neither shuffled nor multiplied, and repeated rows stay repeated.
    """
    known = [F.col(c).isNotNull() for c in rules.required if c not in STATION_IDS]
    missing = F.col("start_station_id").isNull() | F.col("end_station_id").isNull()
    rides = prepare_trips(raw).filter(duration_ok(rules)).filter(box_ok(rules)).filter(reduce(Column.__and__, known, missing))
    columns = rides.columns
    for end in ("start", "end"):
        lat, lng = F.col(f"{end}_lat"), F.col(f"{end}_lng")
        own = dict(zip("xyz", space_cell(f"{end}_lat", f"{end}_lng", within_m + 1.0)))
        rides = rides.withColumns(own).join(bounded_broadcast(cells), [*"xyz"], "left")
        distances = F.transform("stations", lambda s: F.struct(
            F.round(haversine_km(lat, lng, s["lat"], s["lng"]) * 1000).cast("bigint").alias("distance"), s["station_id"].alias("id")
        ))
        nearest = F.when(F.col(f"{end}_station_id").isNull(), F.array_min(distances))
        rides = rides.withColumn(f"{end}_nearest", nearest).drop(*"xyz", "stations").filter(
            F.col(f"{end}_station_id").isNotNull() | (F.col(f"{end}_nearest.distance") <= within_m)
        )
    filled = {f"{end}_station_id": F.coalesce(f"{end}_station_id", f"{end}_nearest.id") for end in ("start", "end")}
    distances = [F.col(f"{end}_nearest.distance").alias(f"{end}_distance_m") for end in ("start", "end")]
    return rides.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in columns], *distances)


def map_cell(lat: str, lng: str) -> list[Column]:
    """A position's cell of a thousandth of a degree each way, from coordinates of six decimals."""
    return [F.floor(F.col(c).cast("decimal(9,6)") * 1000).cast("bigint").alias(n) for c, n in ((lat, "cell_lat"), (lng, "cell_lng"))]


def _with_neighbours(cells: DataFrame) -> DataFrame:
    """Every row once for its own cell and once for each of the eight around it."""
    for axis in ("cell_lat", "cell_lng"):
        cells = cells.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    return cells


def off_dock_points(raw: DataFrame, positions: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Per map cell, how often a bike was taken or left there away from any station.

    A point counts if its end of the ride has no station id and lies in the service box,
    and no station of ``positions`` stands in its cell or the eight around it.
    """
    rides = prepare_trips(raw).filter(duration_ok(rules))
    points = rides.select(F.inline(F.array(*[
        F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lng").alias("lng"))
        for end in ("start", "end")
    ]))).filter(F.col("station_id").isNull() & in_box("lat", "lng", rules))
    counted = points.groupBy(*map_cell("lat", "lng")).agg(F.count("*").alias("points"))
    served = _with_neighbours(positions.select(*map_cell("lat", "lng"))).distinct()
    return counted.join(bounded_broadcast(served), ["cell_lat", "cell_lng"], "left_anti")


def propose_new_stations(points: DataFrame, stations: int = 20) -> DataFrame:
    """Cells for new stations, each the one that serves most points not yet served.

    ``points`` is the written result of ``off_dock_points``: at most one row per cell of
    the service box, however many rides there are.  Each choice is one aggregation over
    it, of which a single row comes back.  Fewer cells return when no point is left.
    """
    chosen: list[tuple] = []
    while len(chosen) < stations:
        best = _with_neighbours(points).groupBy("cell_lat", "cell_lng").agg(F.sum("points").alias("points")).orderBy(
            F.desc("points"), "cell_lat", "cell_lng"
        ).first()
        if best is None:
            break
        chosen.append((len(chosen) + 1, *best))
        near = (F.abs(F.col("cell_lat") - best.cell_lat) <= 1) & (F.abs(F.col("cell_lng") - best.cell_lng) <= 1)
        points = points.filter(~near)
    return points.sparkSession.createDataFrame(chosen, "rank int, cell_lat bigint, cell_lng bigint, points bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

# Bikes out per date: the peak, when, and the minutes.
BIKES_IN_USE_SQL = f"""
WITH d AS (
  SELECT started_at, ended_at, unnest(generate_series(date_trunc('day', started_at), ended_at - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS midnight
  FROM ({UNIQUE_TRIPS_SQL})),
o AS (SELECT midnight, greatest(started_at, midnight) AS a, least(ended_at, midnight + INTERVAL 1 DAY) AS b FROM d),
e AS (SELECT midnight, a AS m, 1 AS c FROM o UNION ALL SELECT midnight, b, -1 FROM o WHERE b < midnight + INTERVAL 1 DAY),
r AS (SELECT midnight, m, sum(sum(c)) OVER (PARTITION BY midnight ORDER BY m) AS n FROM e GROUP BY midnight, m),
u AS (SELECT midnight, sum(epoch_us(b) - epoch_us(a)) / 60000000.0 AS minutes_out FROM o GROUP BY midnight)
SELECT CAST(midnight AS DATE) AS date_key, n::BIGINT AS max_out, m AS peak_at, minutes_out
FROM (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY midnight ORDER BY n DESC, m) = 1) JOIN u USING (midnight)
"""

# Bikes and free docks that each station needs at midnight.
STATION_STOCK_PLAN_SQL = f"""
WITH t AS ({UNIQUE_TRIPS_SQL}),
e AS (SELECT start_station_id AS station_id, started_at AS m, -1 AS c FROM t UNION ALL SELECT end_station_id, ended_at, 1 FROM t),
b AS (SELECT station_id, CAST(m AS DATE) AS d, sum(sum(c)) OVER (PARTITION BY station_id, CAST(m AS DATE) ORDER BY m) AS n
      FROM e GROUP BY station_id, m),
x AS (SELECT station_id, d, greatest(-min(n), 0) AS dip, greatest(max(n), 0) AS rise FROM b GROUP BY station_id, d),
p AS (SELECT station_id, count(*) AS days, list_sort(list(dip)) AS dips, list_sort(list(rise)) AS rises FROM x GROUP BY station_id),
k AS (SELECT station_id, greatest(docks, 0) AS docks FROM station_capacity
      WHERE effective_date <= (SELECT CAST(max(started_at) AS DATE) FROM t)
      QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY effective_date DESC, change_id DESC) = 1),
n AS (SELECT station_id, days, dips[(95 * days + 99) // 100]::BIGINT AS bikes_needed, rises[(95 * days + 99) // 100]::BIGINT AS free_docks_needed FROM p)
SELECT station_id, days, bikes_needed, free_docks_needed, docks, docks >= bikes_needed + free_docks_needed AS enough
FROM n LEFT JOIN k USING (station_id)
"""

# Rides without a station id at one end or both, with the nearest station there.
RECOVERED_RIDES_SQL = f"""
WITH s AS ({STAGED_TRIPS_SQL}),
e AS (SELECT start_station_id AS id, start_lat AS lat, start_lng AS lng FROM s UNION ALL SELECT end_station_id, end_lat, end_lng FROM s),
p AS (SELECT id, quantile_disc(lat, 0.5) AS lat, quantile_disc(lng, 0.5) AS lng FROM e GROUP BY id),
r AS (SELECT *, row_number() OVER () AS n FROM ({PREPARED_TRIPS_SQL})
      WHERE {DURATION_RULE_SQL} AND {BOX_RULE_SQL} AND end_lat IS NOT NULL AND end_lng IS NOT NULL
        AND (start_station_id IS NULL OR end_station_id IS NULL)),
q AS (SELECT n, 'start' AS side, start_lat AS a, start_lng AS o FROM r WHERE start_station_id IS NULL
      UNION ALL SELECT n, 'end', end_lat, end_lng FROM r WHERE end_station_id IS NULL),
c AS (SELECT n, side, id, CAST(round(12742000 * asin(least(1, sqrt(pow(sin(radians(lat - a) / 2), 2)
             + cos(radians(a)) * cos(radians(lat)) * pow(sin(radians(lng - o) / 2), 2))))) AS BIGINT) AS m FROM q, p),
b AS (SELECT * FROM c WHERE m <= 200 QUALIFY row_number() OVER (PARTITION BY n, side ORDER BY m, id) = 1)
SELECT r.* EXCLUDE (n) REPLACE (coalesce(start_station_id, x.id) AS start_station_id, coalesce(end_station_id, y.id) AS end_station_id),
       x.m AS start_distance_m, y.m AS end_distance_m
FROM r LEFT JOIN b x ON x.n = r.n AND x.side = 'start' LEFT JOIN b y ON y.n = r.n AND y.side = 'end'
WHERE (start_station_id IS NOT NULL OR x.id IS NOT NULL) AND (end_station_id IS NOT NULL OR y.id IS NOT NULL)
"""
