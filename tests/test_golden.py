"""The golden rides: cleaning funnel, dimensions, fact and headline analysis."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from velostar.functions.timestamps import duration_micros, parse_wallclock
from velostar.plans import jobs

from builders import golden_source


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return golden_source(str(tmp_path_factory.mktemp("golden")))


def test_funnel(spark, source):
    rows = {r["rule"]: r["rows_after"] for r in jobs.cleaning_funnel(spark, source).collect()}
    assert rows == {"raw": 23, "duration": 19, "required_columns": 15, "bounding_box": 11}


def test_staged_rows(spark, source):
    staged = jobs.stage_trips(spark, source)
    ids = sorted(r["ride_id"] for r in staged.collect())
    assert ids == sorted(["k01", "k02", "k02", "k03", "k04", "k05", "k06", "k07", "f01", "f02", "f03"])
    k07 = staged.filter("ride_id = 'k07'").first()
    assert k07["duration_minutes"] == 80.0  # wall clock across the spring clock change
    f01 = staged.filter("ride_id = 'f01'").first()
    assert f01["rideable_type"] is None  # empty text is missing


def test_wallclock_duration_ignores_session_zone(spark):
    df = spark.createDataFrame([("2023-03-12 02:30:00", "2023-03-12 03:10:00")], "s string, e string")
    us = df.select(duration_micros(parse_wallclock("s"), parse_wallclock("e")).alias("us")).first()["us"]
    assert us == 40 * 60_000_000


def test_timestamp_shapes(spark):
    values = ["2023-07-01 08:00:00", "2023-07-01 08:00:00.5", "2023-07-01 08:00:00.1234567", "2023",
              "07/14/2023 08:15", "2024-02-30 10:00:00", "", "2023-07-01 24:00:00", "2023-07-01 08:00:00\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["t"] for r in df.select(parse_wallclock("v").alias("t")).collect()]
    assert got[0] == dt.datetime(2023, 7, 1, 8, 0)
    assert got[1] == dt.datetime(2023, 7, 1, 8, 0, 0, 500000)
    assert got[2:] == [None] * 7


def test_dimensions(spark, source):
    stations = [tuple(r) for r in jobs.build_dim_station(spark, source).orderBy("station_sk").collect()]
    assert [s[:3] for s in stations] == [(1, "5300.10", "Delta"), (2, "S1", "Alpha Plaza"), (3, "S2", "Beta"),
                                         (4, "S3", "Gamma")]
    assert stations[1][3] == pytest.approx(40.71)
    assert [tuple(r) for r in jobs.build_dim_bike(spark, source).orderBy("bike_sk").collect()] == [
        (1, "classic"), (2, "electric")]
    assert [tuple(r) for r in jobs.build_dim_user_type(spark, source).orderBy("user_sk").collect()] == [
        (1, "casual"), (2, "member")]
    dates = [(r["date_sk"], r["day_of_week"]) for r in jobs.build_dim_date(spark, source).orderBy("date_sk").collect()]
    assert dates == [(20230312, "Sunday"), (20230701, "Saturday"), (20230702, "Sunday"), (20230703, "Monday"),
                     (20230704, "Tuesday"), (20230705, "Wednesday")]
    classes = [r["weather_condition"][0] for r in jobs.build_dim_weather(spark, source).orderBy("weather_sk").collect()]
    assert classes == ["1", "1", "2", "3", "3", "2"]


def test_fact(spark, source):
    fact = jobs.build_fact_trips(spark, source).orderBy("date_sk", "end_date_sk", "start_station_sk", "bike_sk")
    got = [tuple(r) for r in fact.collect()]
    D = Decimal
    assert got == [
        (20230312, 20230312, 2, 1, 2, 1, 1, D("80.00"), D("80.00")),
        (20230701, 20230701, 2, 1, 2, 2, 3, D("4.00"), D("12.00")),
        (20230701, 20230702, 2, 2, 1, 2, 1, D("20.00"), D("20.00")),
        (20230702, 20230703, 3, 1, 1, 3, 1, D("1440.00"), D("1440.00")),
        (20230703, 20230703, 3, 2, 2, 4, 1, D("1.01"), D("1.01")),
        (20230704, 20230704, 2, 1, 2, 5, 1, D("30.00"), D("30.00")),
    ]


def test_drop_report(spark, source):
    got = {r["reason"]: r["trips"] for r in jobs.fact_drop_report(spark, source).collect()}
    assert got == {"no_station": 0, "no_bike_type": 1, "no_user_type": 1, "no_weather_day": 1, "kept": 8}


def test_trips_by_bike_type_sums_trip_counts(spark, source):
    got = {r["bike_type"]: r["trips"] for r in jobs.trips_by_bike_type(spark, source).collect()}
    assert got == {"classic": 6, "electric": 2}


def test_rain_buckets(spark, source):
    got = {r["rain_category"][0]: (r["days"], r["avg_daily_trips"], r["avg_label"])
           for r in jobs.avg_daily_trips_by_rain_bucket(spark, source).collect()}
    assert got == {"1": (2, 2.5, 2), "2": (1, 1.0, 1), "3": (2, 1.0, 1)}
    by_condition = {r["weather_condition"][0]: r["avg_daily_trips"]
                    for r in jobs.avg_daily_trips_by_condition(spark, source).collect()}
    assert by_condition == {k: v[1] for k, v in got.items()}


def test_calendar_rollup_levels(spark, source):
    rows = jobs.calendar_rollup(spark, source).collect()
    total = [r for r in rows if r["level"] == "all"][0]
    assert total["trips"] == 8 and total["total_minutes"] == Decimal("1583.01")
    assert total["avg_minutes"] == Decimal("197.88")
    assert {r["level"] for r in rows} == {"day", "month", "quarter", "year", "all"}


def test_check_primary_keys_clean(spark, source):
    assert all(r["null_keys"] == 0 and r["duplicate_keys"] == 0
               for r in jobs.check_primary_keys(spark, source).collect())


def test_refresh_reports_row_counts(spark, source):
    got = {r["table_name"]: r["row_count"] for r in jobs.refresh_warehouse(spark, source).collect()}
    assert got == {"dim_station": 4, "dim_date": 6, "dim_bike": 2, "dim_user_type": 2, "dim_weather": 6,
                   "fact_trips": 6}


def test_rule_options(spark, source):
    from velostar.functions.measures import rain_class
    from velostar.operators.cleaning import TripRules, clean_trips

    raw = spark.read.parquet(f"{source}/ride_csv_rows.parquet")
    both = {r["ride_id"] for r in clean_trips(raw, TripRules(box_both_ends=True)).collect()}
    assert "k06" not in both and "k01" in both  # k06 ends at (0, 0)
    rain = spark.createDataFrame([(0.0,), (2.0,), (9.0,), (None,), (-1.0,)], "p double")
    default = [r[0] for r in rain.select(rain_class("p")).collect()]
    labelled = [r[0] for r in rain.select(rain_class("p", unknown_label="0_Unbekannt")).collect()]
    assert [x[0] for x in default] == ["1", "2", "3", "3", "3"]
    assert [x[0] for x in labelled] == ["1", "2", "3", "0", "0"]
