"""Profiles on hand-built rows that pin their subtle rules."""

from __future__ import annotations

import math

from velostar.plans import jobs

from builders import write_rides


def _ride(rid, start, end="", name="Alpha", sid="S1", lat=40.7, file="JC-202307-bikeshare-tripdata.csv",
          member="member", bike="classic"):
    """A made-up raw trip record; keyword arguments override single fields."""
    end = end or start.replace(":00:00", ":10:00")
    return {"ride_id": rid, "rideable_type": bike, "started_at": start, "ended_at": end,
            "start_station_name": name, "start_station_id": sid, "end_station_name": "Beta",
            "end_station_id": "S2", "start_lat": lat, "start_lng": -74.0, "end_lat": 40.8, "end_lng": -74.1,
            "member_casual": member, "source_file": file}


def test_repeated_ride_ids_compare_whole_rows(spark, tmp_path):
    nan = float("nan")
    rows = [
        _ride("A", "2023-07-01 08:00:00", lat=nan), _ride("A", "2023-07-01 08:00:00", lat=nan),
        _ride("B", "2023-07-01 08:00:00"), _ride("B", "2023-07-01 08:00:00", end="2023-07-01 09:00:00",
                                                 file="JC-202308-bikeshare-tripdata.csv"),
        _ride("b", "2023-07-01 08:00:00"), _ride(None, "2023-07-01 08:00:00"), _ride(None, "2023-07-01 08:00:00"),
    ]
    write_rides(str(tmp_path), rows)
    got = {r["ride_id"]: tuple(r)[1:] for r in jobs.repeated_ride_ids(spark, str(tmp_path)).collect()}
    assert got == {"A": (2, 1, 1), "B": (2, 2, 2)}


def test_late_rows_per_file(spark, tmp_path):
    rows = [
        _ride("1", "2021-12-31 23:00:00", file="JC-202201-bikeshare-tripdata.csv"),
        _ride("2", "2022-10-15 08:00:00", file="JC-202301-bikeshare-tripdata.csv"),
        _ride("3", "2023-02-01 08:00:00", file="JC-202301-bikeshare-tripdata.csv"),
        _ride("4", "2023-01-05 08:00:00", file="JC-202301-bikeshare-tripdata.csv"),
        _ride("5", "2023", file="JC-202301-bikeshare-tripdata.csv"),
        _ride("6", "2023-03-01 08:00:00", file="JC-202303-bikeshare-tripdata.csv"),
    ]
    write_rides(str(tmp_path), rows)
    got = {r["source_file"][3:9]: tuple(r)[1:] for r in jobs.late_trip_rows(spark, str(tmp_path)).collect()}
    assert got == {"202201": (1, 0, 1), "202301": (1, 1, 3)}


def test_station_consistency_and_renames(spark, tmp_path):
    rows = [
        _ride("r2", "2023-07-01 08:00:00", name="Zeta", lat=40.70),
        _ride("r1", "2023-07-01 08:00:00", name="alpha", lat=40.71),
        _ride("r0", "2023-07-01 09:00:00", name=None, lat=40.72),
        _ride("r3", "2023-07-02 08:00:00", name="alpha ", lat=40.70),
        _ride("x1", "2023-07-01 08:00:00", name=None, sid="S9", lat=40.75),
    ]
    write_rides(str(tmp_path), rows)
    got = {r["start_station_id"]: tuple(r)[1:] for r in jobs.station_consistency(spark, str(tmp_path)).collect()}
    assert got == {"S1": (3, 3, "alpha"), "S9": (0, 1, None)}
    renamed = {r["start_station_id"]: (r["n_names"], list(r["names"]))
               for r in jobs.renamed_stations(spark, str(tmp_path)).collect()}
    assert renamed == {"S1": (3, ["Zeta", "alpha", "alpha "])}
    top = [tuple(r) for r in jobs.top_jitter_stations(spark, str(tmp_path)).collect()]
    assert top == [(1, "S1", 3), (2, "S9", 1)]


def test_top_stations_and_weekday_labels(spark, tmp_path):
    rows = ([_ride(f"a{i}", "2023-07-03 08:00:00", name="B St") for i in range(3)]
            + [_ride(f"b{i}", "2023-07-09 08:00:00", name="A St") for i in range(3)]
            + [_ride("c", "2023-07-05 08:00:00", name="A St ")])
    write_rides(str(tmp_path), rows)
    top = [tuple(r) for r in jobs.top_start_stations(spark, str(tmp_path)).collect()]
    assert top == [(1, "A St", 3), (2, "B St", 3), (3, "A St ", 1)]
    days = sorted(tuple(r) for r in jobs.trips_by_weekday(spark, str(tmp_path)).collect())
    assert days == [(0, "Mo", 3), (2, "Mi", 1), (6, "So", 3)]


def test_trip_distance_nulls_outside_box(spark, tmp_path):
    far = _ride("far", "2023-07-01 08:00:00")
    far.update(end_lat=0.0, end_lng=0.0)
    write_rides(str(tmp_path), [_ride("near", "2023-07-01 08:00:00"), far])
    got = {r["ride_id"]: r["distance_km"] for r in jobs.trip_distance(spark, str(tmp_path)).collect()}
    assert got["far"] is None
    p1, p2 = math.radians(40.7), math.radians(40.8)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(-0.1) / 2) ** 2
    assert math.isclose(got["near"], 2 * 6371.0 * math.asin(math.sqrt(a)), rel_tol=1e-12)
