"""Fill levels of stations, and the bikes to move between neighbours each day."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.measures import EARTH_RADIUS_KM, haversine_km
from velostar.operators.joins import bounded_broadcast
from velostar.operators.profiling import station_daily_net_flow
from velostar.operators.stats import exact_quantiles

FILL_LEVELS = (
    "station_id string, date_key date, docks int, net bigint, bikes bigint, moved bigint, fill double, "
    "is_empty boolean, is_full boolean"
)
MOVES = "date_key date, from_station_id string, to_station_id string, distance_m bigint, bikes bigint"


def docks_over_time(capacity: DataFrame) -> DataFrame:
    """Dock counts with the dates from which and before which they hold.

    Of several counts for a station and date, the one recorded last holds.
    """
    latest = capacity.groupBy("station_id", "effective_date").agg(F.max_by("docks", "change_id").alias("docks"))
    following = F.lead("effective_date").over(Window.partitionBy("station_id").orderBy("effective_date"))
    return latest.select(
        "station_id", F.greatest("docks", F.lit(0)).cast("int").alias("docks"), F.col("effective_date").alias("valid_from"),
        following.alias("valid_before"),
    )


def _fill_station(days: pd.DataFrame) -> pd.DataFrame:
    """Carry one station's bikes from date to date, within its docks."""
    days, bikes, rows = days.sort_values("date_key"), None, []
    for day in days.itertuples(index=False):
        want = (day.docks // 2 if bikes is None else bikes) + day.net
        bikes = min(max(want, 0), day.docks)
        fill = bikes / day.docks if day.docks else None
        rows.append((day.station_id, day.date_key, day.docks, day.net, bikes, want - bikes, fill, bikes == 0, bikes == day.docks))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in FILL_LEVELS.split(", ")]).astype({"fill": "object"})


def station_fill_levels(trips: DataFrame, capacity: DataFrame) -> DataFrame:
    """Bikes at each station after every date with rides, held between none and its docks.

    The first date starts with half the docks filled.  ``moved`` is what had to be taken
    away (or, negative, brought) to stay within the docks.  Dates before a station's
    first dock count are left out.  Only one row per station and date, never rides,
    reaches the step that goes through a station's dates in order.
    """
    days = station_daily_net_flow(trips).select("station_id", "date_key", "net")
    docks = bounded_broadcast(docks_over_time(capacity)).alias("docks")
    holds = (
        (F.col("days.station_id") == F.col("docks.station_id"))
        & (F.col("date_key") >= F.col("valid_from"))
        & (F.col("valid_before").isNull() | (F.col("date_key") < F.col("valid_before")))
    )
    known = days.alias("days").join(docks, holds).select("days.station_id", "date_key", "docks", "net")
    return known.groupBy("station_id").applyInPandas(_fill_station, FILL_LEVELS)


def station_positions(trips: DataFrame) -> DataFrame:
    """Each station's lower median latitude and longitude over all starts and ends there."""
    points = trips.select(F.inline(F.array(*[
        F.struct(F.col(f"{end}_station_id").alias("station_id"), F.lit(axis).alias("axis"), F.col(f"{end}_{axis}").alias("degrees"))
        for end in ("start", "end") for axis in ("lat", "lng")
    ]))).filter(F.col("station_id").isNotNull())
    # Counted per 0.0001 degrees, about ten metres, since a station's points lie close together.
    medians = exact_quantiles(points, "degrees", (0.5,), ["station_id", "axis"], buckets_per_unit=10_000, interpolate=False)
    return medians.groupBy("station_id").agg(*[F.max(F.when(F.col("axis") == axis, F.col("q0"))).alias(axis) for axis in ("lat", "lng")])


def space_cell(lat: str, lng: str, edge_m: float) -> list[Column]:
    """The cube of space, ``x``, ``y`` and ``z``, that a point on the earth lies in."""
    p, q, radius = F.radians(lat), F.radians(lng), EARTH_RADIUS_KM * 1000
    return [
        F.floor(value * radius / edge_m).alias(axis)
        for axis, value in zip("xyz", (F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p)))
    ]


def near_stations(positions: DataFrame, within_m: int = 1000) -> DataFrame:
    """Ordered pairs of stations at most so many metres apart, with their distance.

    Stations are dealt into cubes of that edge in space, and only those in the same or a
    touching cube are compared.  Unlike cells of degrees, this holds at any latitude.
    """
    placed = positions.select("station_id", "lat", "lng", *space_cell("lat", "lng", within_m + 1.0))

    def around(cell: str) -> Column:
        return F.array(*[F.col(cell) + step for step in (-1, 0, 1)])

    others = placed.select(F.col("station_id").alias("to_station_id"), F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"), *"xyz")
    for cell in "xyz":
        others = others.withColumn(cell, F.explode(around(cell)))
    distance = F.round(haversine_km("lat", "lng", "to_lat", "to_lng") * 1000).cast("bigint")
    pairs = placed.join(others, [*"xyz"]).filter(F.col("station_id") != F.col("to_station_id"))
    return pairs.select(F.col("station_id").alias("from_station_id"), "to_station_id", distance.alias("distance_m")).filter(
        F.col("distance_m") <= within_m
    )


def _match(date: object, options: Iterable[tuple]) -> list[tuple]:
    """One date's moves, nearest pairs first, then the needs that are left."""
    options = [tuple(o) for o in options]
    need = {to: n for to, n, *_ in options}
    surplus = {giver: n for _, _, giver, n, _ in options if giver is not None}
    moves = []
    for distance, giver, to in sorted((d, giver, to) for to, _, giver, _, d in options if giver is not None):
        if bikes := min(surplus[giver], need[to]):
            surplus[giver] -= bikes
            need[to] -= bikes
            moves.append((date, giver, to, distance, bikes))
    return moves + [(date, None, to, None, n) for to, n in need.items() if n]


def _match_date(options: pd.DataFrame) -> pd.DataFrame:
    clean = [
        (to, int(need), None if giver is None or giver != giver else giver, 0 if math.isnan(surplus) else int(surplus), distance)
        for to, need, giver, surplus, distance in options[["to_station_id", "need", "from_station_id", "surplus", "distance_m"]].itertuples(index=False)
    ]
    out = pd.DataFrame(_match(options["date_key"].iloc[0], clean), columns=[c.split()[0] for c in MOVES.split(", ")])
    return out.astype({"distance_m": "Int64"})


def rebalancing_moves(trips: DataFrame, near: DataFrame) -> DataFrame:
    """Per date, bikes to bring to stations that lost some from near ones that gained some.

    ``near`` is the written result of ``near_stations``.  Pairs are served by distance,
    then by their ids.  What no near station can give is a row without a giver.  A date's
    step sees at most one row per pair of near stations, whatever the number of rides.
    """
    nets = station_daily_net_flow(trips).select("station_id", "date_key", "net").filter(F.col("net") != 0)
    givers = nets.filter(F.col("net") > 0).select("date_key", F.col("station_id").alias("from_station_id"), F.col("net").alias("surplus"))
    takers = nets.filter(F.col("net") < 0).select("date_key", F.col("station_id").alias("to_station_id"), (-F.col("net")).alias("need"))
    offers = givers.join(bounded_broadcast(near), "from_station_id")
    return takers.join(offers, ["date_key", "to_station_id"], "left").groupBy("date_key").applyInPandas(_match_date, MOVES)
