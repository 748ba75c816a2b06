"""Ride versions, weather at the start, station history, fill levels, moves and forecasts, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest

from velostar.operators import fleet, rebalancing
from velostar.operators.forecast import forecast_daily_trips
from velostar.operators.versions import NEWEST_BY, station_history, unique_trips
from velostar.plans import jobs
from velostar.plans.staging import STAGED_TRIPS_COLUMNS, STAGED_TRIPS_SCHEMA, STAGED_WEATHER_SCHEMA

from builders import POLL_SCHEMA, golden_rows, write_rides, write_table
from conftest import data_dir

CAPACITY_SCHEMA = "change_id bigint, station_id string, effective_date date, docks int"


def _trip(start="A", end="B", day=dt.date(2024, 5, 1), end_day=None, names=("a", "b"), ride_id="r", **more):
    """One made-up staged ride."""
    trip = dict.fromkeys(STAGED_TRIPS_COLUMNS) | {
        "ride_id": ride_id, "started_at": dt.datetime.combine(day, dt.time(8)), "source_file": "f1",
        "ended_at": dt.datetime.combine(end_day or day, dt.time(9)), "start_station_id": start, "end_station_id": end,
        "start_station_name": names[0], "end_station_name": names[1], "start_lat": 40.7, "start_lng": -74.0,
        "end_lat": 40.7, "end_lng": -74.0, "duration_minutes": 60.0,
    }
    return trip | more


def _frame(spark, trips):
    return spark.createDataFrame([tuple(t[c] for c in STAGED_TRIPS_COLUMNS) for t in trips], STAGED_TRIPS_SCHEMA)


def test_unique_trips_ignore_order_and_copies(spark):
    rng = random.Random(6)
    trips = [
        _trip(ride_id=rng.choice(["x", "X", "x ", None, "y"]), source_file=f"f{rng.randrange(3)}", end_lat=rng.choice([None, 40.1, 40.2]),
              rideable_type=rng.choice([None, "a", "b"]), day=dt.date(2024, 5, rng.randrange(1, 3)))
        for _ in range(200)
    ]
    order = [*NEWEST_BY, *(c for c in STAGED_TRIPS_COLUMNS if c not in NEWEST_BY)]
    versions = defaultdict(list)
    for t in trips:
        versions[t["ride_id"]].append(tuple((t[c] is not None, t[c]) if t[c] is not None else (False, 0) for c in order))
    want = [max(v) for k, v in versions.items() if k is not None] + versions[None]
    rng.shuffle(trips)
    copies = [t for t in trips if t["ride_id"] == "y"] * 3
    for rows in (trips, trips[::-1] + copies):
        got = [tuple((r[c] is not None, r[c]) if r[c] is not None else (False, 0) for c in order) for r in unique_trips(_frame(spark, rows)).collect()]
        assert sorted(got) == sorted(want)


def test_last_observation_across_clock_changes(spark, tmp_path):
    city, times = ZoneInfo("America/New_York"), []
    for day in (dt.datetime(2024, 3, 10), dt.datetime(2024, 11, 3), dt.datetime(2024, 7, 1)):
        times += [day + dt.timedelta(minutes=m) for m in range(0, 1440, 15) if m % 150 < 45]
    # Made-up responses, some with times that name no moment.
    texts = [t.strftime("%Y-%m-%dT%H:%M") for t in times] + ["2024-07-01", "2024-07-01T25:00", "2024-02-30T10:00", "2024-07-01T07:45\n"]
    polls = [
        {"poll_id": i, "polled_at": dt.datetime(2024, 1, 1), "landed_at": dt.datetime(2024, 1, 1), "http_status": 200,
         "body": json.dumps({"current_weather": {"time": t, "temperature": None if i % 7 == 0 else i, "windspeed": i / 2}})}
        for i, t in enumerate(texts)
    ]
    rng, template, rides = random.Random(2), golden_rows()[0], []
    for day in ("2024-03-10", "2024-11-03", "2024-07-01"):
        for i in range(150):
            start = dt.datetime.fromisoformat(day) + dt.timedelta(minutes=rng.randrange(0, 1400, 5), seconds=rng.choice([0, 0, 1]))
            rides.append(template | {"ride_id": f"{day}-{i}", "started_at": str(start), "ended_at": str(start + dt.timedelta(minutes=9))})
    write_rides(str(tmp_path), rides)
    write_table(str(tmp_path), "weather_polls", polls, POLL_SCHEMA)
    observed = {}
    for i, t in enumerate(times):  # later moments replace earlier ones that read the same
        local = t.replace(tzinfo=dt.timezone.utc).astimezone(city).replace(tzinfo=None)
        observed[local] = max(observed.get(local, (t, i)), (t, i))
    got = {r.ride_id: tuple(r)[1:] for r in jobs.trips_with_current_weather(spark, str(tmp_path)).collect()}
    assert len(got) == len(rides)
    for ride in rides:
        start = dt.datetime.fromisoformat(ride["started_at"])
        recent = [o for o in observed if start - dt.timedelta(minutes=60) <= o <= start]
        want = (start, None, None, None)
        if recent:
            i = observed[max(recent)][1]
            want = (start, max(recent), None if i % 7 == 0 else float(i), i / 2)
        assert got[ride["ride_id"]] == want


def test_a_returning_name_is_a_new_version(spark):
    names = ["Old", "Old", "New", "Old ", None, "  ", "Old"]
    trips = [_trip("S", "T", dt.date(2024, 5, 1 + 2 * i), names=(n, None)) for i, n in enumerate(names)]
    trips += [_trip("S", "T", dt.date(2024, 5, 5), names=("Best", None))] * 2  # most used on that date
    got = [tuple(r) for r in station_history(_frame(spark, trips)).orderBy("version").collect()]
    day = dt.date
    assert got == [
        ("S", 1, "Old", day(2024, 5, 1), day(2024, 5, 4), False),
        ("S", 2, "Best", day(2024, 5, 5), day(2024, 5, 6), False),
        ("S", 3, "Old", day(2024, 5, 7), None, True),
    ]


def _daily_nets(trips):
    nets = Counter()
    for t in trips:
        nets[t["end_station_id"], t["ended_at"].date()] += 1
        nets[t["start_station_id"], t["started_at"].date()] -= 1
    return nets


def _network(rng, n=600):
    """Made-up rides between eleven stations, of which some lie far off or across a cell's border."""
    places = {f"S{i}": (40.70 + 0.004 * (i % 4), -74.0 + 0.005 * (i // 4)) for i in range(10)} | {"far": (10.0, 179.9999), "east": (10.0, -179.9999)}
    trips = []
    for _ in range(n):
        a, b = rng.choices(list(places), k=2)
        jitter = [rng.choice((0, 0.0001, -0.0002)) for _ in range(4)]
        first = dt.date(2024, 5, 1) + dt.timedelta(rng.randrange(12))
        trips.append(_trip(a, b, first, first + dt.timedelta(rng.randrange(2)), start_lat=places[a][0] + jitter[0],
                           start_lng=places[a][1] + jitter[1], end_lat=places[b][0] + jitter[2], end_lng=places[b][1] + jitter[3]))
    return trips


def test_fill_levels_stay_within_the_docks(spark):
    trips = _network(random.Random(3))
    day = dt.date(2024, 5, 1)
    capacity = [
        (1, "S0", day - dt.timedelta(900), 4), (2, "S0", day + dt.timedelta(4), 9), (3, "S0", day + dt.timedelta(4), 1),
        (4, "S1", day, 5), (5, "S2", day + dt.timedelta(6), 0), (6, "S3", day, 1000), (7, "S4", day + dt.timedelta(99), 7),
        (8, "S5", day, -3), (9, "unused", day, 7),
    ]
    docks = defaultdict(dict)
    for _, station, since, count in capacity:
        docks[station][since] = max(count, 0)
    want, bikes = {}, {}
    for (station, date), net in sorted(_daily_nets(trips).items(), key=lambda kv: kv[0][1]):
        since = max((s for s in docks[station] if s <= date), default=None)
        if since is None:
            continue
        n = docks[station][since]
        wished = bikes.get(station, n // 2) + net
        bikes[station] = min(max(wished, 0), n)
        own = bikes[station]
        want[station, date] = (n, net, own, wished - own, own / n if n else None, own == 0, own == n)
    got = rebalancing.station_fill_levels(_frame(spark, trips), spark.createDataFrame(capacity, CAPACITY_SCHEMA)).collect()
    assert {(r.station_id, r.date_key): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert any(v[5] for v in want.values()) and any(v[6] for v in want.values())


def test_moves_match_brute_force(spark):
    trips = _network(random.Random(8))
    points = defaultdict(lambda: ([], []))
    for t in trips:
        for end in ("start", "end"):
            for axis, values in zip(("lat", "lng"), points[t[f"{end}_station_id"]]):
                values.append(t[f"{end}_{axis}"])
    at = {s: [math.radians(sorted(v)[(len(v) + 1) // 2 - 1]) for v in axes] for s, axes in points.items()}

    def metres(a, b):
        (p, x), (q, y) = at[a], at[b]
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
        return round(2 * 6371000 * math.asin(math.sqrt(h)))

    by_date, want = defaultdict(dict), set()
    for (station, date), net in _daily_nets(trips).items():
        by_date[date][station] = net
    for date, nets in by_date.items():
        left = dict(nets)
        pairs = sorted((metres(a, b), a, b) for a in nets for b in nets if nets[a] > 0 > nets[b] and metres(a, b) <= 1000)
        for distance, a, b in pairs:
            if bikes := min(left[a], -left[b]):
                left[a] -= bikes
                left[b] += bikes
                want.add((date, a, b, distance, bikes))
        want |= {(date, None, s, None, -n) for s, n in left.items() if n < 0}
    frame = _frame(spark, trips)
    near = rebalancing.near_stations(rebalancing.station_positions(frame))
    got = [tuple(r) for r in rebalancing.rebalancing_moves(frame, near).collect()]
    assert set(got) == want and len(got) == len(want)
    assert {("far", "east"), ("east", "far")} & {(m[1], m[2]) for m in want}, "neighbours across the date line"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_last_years_weekday(spark, scale):
    rows = {r.date_key: r for r in jobs.forecast_daily_trips(spark, data_dir(scale)).collect()}
    trips = Counter(r.started_at.date() for r in jobs._trips(spark, data_dir(scale)).select("started_at").collect())
    assert len(rows) == 365 and all(r.trips == trips[d] and r.forecast >= 0 for d, r in rows.items())
    error = sum(abs(r.forecast - r.trips) for r in rows.values())
    naive = sum(abs(trips[d - dt.timedelta(364)] - r.trips) for d, r in rows.items())
    assert error <= 0.9 * naive


def test_forecast_learns_from_the_past_alone(spark):
    rng = random.Random(1)
    past = [_trip(day=dt.date(2021, 1, 1) + dt.timedelta(i)) for i in range(1461) for _ in range(rng.randrange(1, 4))]
    later = [_trip(day=dt.date(2025, 3, 1))] * 40
    weather = spark.createDataFrame([(f"2023-{m:02d}-0{d}", 20.0 + m, 1.0, float(d % 3)) for m in range(1, 13) for d in range(1, 9)], STAGED_WEATHER_SCHEMA)

    def forecast(trips):
        return {r.date_key: r.forecast for r in forecast_daily_trips(_frame(spark, trips), weather, 2025).collect()}

    without = forecast(past)
    assert forecast(past + later) == without and all(math.isfinite(v) and v >= 0 for v in without.values())
    assert set(forecast([]).values()) == {0.0} == set(forecast(later).values())
    assert set(forecast([_trip(day=dt.date(2024, 12, 30))] * 4).values()) == {2.0}


def test_new_stations_serve_most_points_each(spark):
    rng = random.Random(11)

    def near(centre, spread=4000):
        return (centre + rng.randrange(-spread, spread)) / 1e6

    rows, points = [], Counter()
    for n in range(600):
        # Made-up rides; most ends lie in a few thousandths of a degree, some outside the service box.
        ends = [(rng.choice([None, "NA", "S1"]), rng.choice([near(40_700_000), 40.701, 0.0, None]), rng.choice([near(-74_000_000), -74.001]))
                for _ in range(2)]
        minutes = rng.choice([0, 5, 60])
        rows.append(("2024-05-01 08:00:00", f"2024-05-01 {8 + minutes // 60:02}:{minutes % 60:02}:00", *ends[0], *ends[1]))
        for station, lat, lng in ends:
            if minutes and station != "S1" and lat:
                points[tuple(math.floor(1000 * Decimal(str(x))) for x in (lat, lng))] += 1
    raw = spark.createDataFrame(rows, "started_at string, ended_at string, " + ", ".join(
        f"{e}_station_id string, {e}_lat double, {e}_lng double" for e in ("start", "end")))
    station = (40.6985, -74.0025)

    def serve(cell):
        return [(cell[0] + i, cell[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]

    for cell in serve((40698, -74003)):
        points.pop(cell, None)
    want = []
    while points and len(want) < 20:
        served = {cell: sum(points[c] for c in serve(cell)) for point in list(points) for cell in serve(point)}
        best = min(served, key=lambda c: (-served[c], c))
        want.append((len(want) + 1, *best, served[best]))
        for cell in serve(best):
            points.pop(cell, None)
    positions = spark.createDataFrame([("S1", *station)], "station_id string, lat double, lng double")
    found = fleet.off_dock_points(raw, positions)
    assert [tuple(r) for r in fleet.propose_new_stations(found).orderBy("rank").collect()] == want and len(want) > 3
    assert fleet.propose_new_stations(found, 2).count() == 2
    assert fleet.propose_new_stations(fleet.off_dock_points(raw.limit(0), positions)).count() == 0
