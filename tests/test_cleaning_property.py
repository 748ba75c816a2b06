"""Staging rules against a plain-Python implementation, over generated rows."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from velostar.functions.nulls import NULL_TOKENS
from velostar.operators.cleaning import clean_trips

SHAPE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")
COLUMNS = ("ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
           "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
           "source_file")
SCHEMA = ", ".join(f"{c} double" if c.endswith(("_lat", "_lng")) else f"{c} string" for c in COLUMNS)


def parse(text):
    if text is None or text in NULL_TOKENS or not SHAPE.fullmatch(text):
        return None
    head, _, frac = text.partition(".")
    try:
        t = dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t + dt.timedelta(microseconds=int(frac.ljust(6, "0"))) if frac else t


def text(v):
    return None if v is None or v in NULL_TOKENS else v


def num(v):
    return None if v is None or math.isnan(v) else v


def expected(rows):
    kept = []
    for r in rows:
        s, e = parse(r["started_at"]), parse(r["ended_at"])
        if s is None or e is None:
            continue
        us = (e - s) // dt.timedelta(microseconds=1)
        minutes = us / 60_000_000
        if not 1 <= minutes <= 1440:
            continue
        if any(v is None for v in (text(r["start_station_id"]), text(r["end_station_id"]), num(r["end_lat"]),
                                   num(r["end_lng"]))):
            continue
        lat, lng = num(r["start_lat"]), num(r["start_lng"])
        if lat is None or lng is None or not (40.0 < lat < 41.5 and -74.5 < lng < -73.0):
            continue
        kept.append((r["ride_id"], s, e, minutes))
    return sorted(kept)


base = dt.datetime(2023, 3, 12, 1, 0, 0)
stamps = st.one_of(
    st.builds(lambda s, f: (base + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S") + f,
              st.integers(0, 2 * 86400), st.sampled_from(["", ".5", ".123456", ".000", ".9"])),
    st.sampled_from(["2023", "07/14/2023 08:15", "2024-02-30 10:00:00", "", "NA", "2023-07-01 24:00:00",
                     "2023-03-12 01:59:59.1234567", None]),
)
coords = st.one_of(st.sampled_from([40.0, 41.5, -73.0, -74.5, 0.0, float("nan"), None]),
                   st.floats(39.9, 41.6), st.floats(-74.6, -72.9))
ids = st.sampled_from(["S1", "5300.10", "NA", "", "null", " NA", "na", None])
row = st.fixed_dictionaries({
    "ride_id": st.text("ABC", min_size=1, max_size=3),
    "rideable_type": st.sampled_from(["classic_bike", "", None]),
    "started_at": stamps, "ended_at": stamps,
    "start_station_name": st.sampled_from(["Alpha", "NaN", None]), "start_station_id": ids,
    "end_station_name": st.just("Beta"), "end_station_id": ids,
    "start_lat": coords, "start_lng": coords, "end_lat": coords, "end_lng": coords,
    "member_casual": st.sampled_from(["member", "<NA>"]), "source_file": st.just("JC-202303-x.csv"),
})


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_clean_trips_matches_python(spark, rows):
    df = spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], SCHEMA)
    got = sorted((r["ride_id"], r["started_at"], r["ended_at"], r["duration_minutes"])
                 for r in clean_trips(df).collect())
    assert got == expected(rows)
