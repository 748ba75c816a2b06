"""Queries without reference SQL, checked against brute-force answers on the real tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from velostar.operators import analytics, dimensions, facts
from velostar.plans import jobs

from conftest import data_dir, duckdb_result


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.01")


def test_regression_matches_numpy_over_daily_totals(spark, source):
    _, rows = duckdb_result(source, analytics.DAILY_TRIPS_WEATHER_SQL)
    days = [r for r in rows if r[1] is not None and r[2] is not None]
    x = np.array([[1.0, r[1], r[2], 1.0 if r[0].weekday() >= 5 else 0.0] for r in days])
    y = np.array([float(r[3]) for r in days])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    got = {r["term"]: r for r in jobs.demand_weather_regression(spark, source).collect()}
    for term, b in zip(["intercept", "temp_max_celsius", "precipitation_mm", "weekend"], beta):
        assert got[term]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[term]["r2"] == pytest.approx(r2, rel=1e-9)
        assert got[term]["days"] == len(days)


def test_refresh_counts_match_reference_tables(spark, source):
    want = {
        "dim_station": dimensions.DIM_STATION_SQL, "dim_date": dimensions.DIM_DATE_SQL,
        "dim_bike": dimensions.DIM_BIKE_SQL, "dim_user_type": dimensions.DIM_USER_TYPE_SQL,
        "dim_weather": dimensions.DIM_WEATHER_SQL, "fact_trips": facts.FACT_TRIPS_SQL,
    }
    got = {r["table_name"]: r["row_count"] for r in jobs.refresh_warehouse(spark, source).collect()}
    assert got == {name: len(duckdb_result(source, sql)[1]) for name, sql in want.items()}


def test_archive_report_kept_rows_match_ingest(spark, source):
    kept = {r["path"]: r["count"] for r in jobs.ingest_trip_archives(spark, source).groupBy("path").count().collect()}
    for r in jobs.archive_ingest_report(spark, source).collect():
        assert r["staged_rows"] == kept.get(r["path"], 0)
        assert r["raw_rows"] >= r["staged_rows"]
        assert (r["member"] is not None) == r["readable"]


def test_streams_equal_batch_answers(spark, source):
    staged = jobs.stage_trips(spark, source)
    daily = {r["date_key"]: r["trips"] for r in jobs.stream_daily_trip_counts(spark, source).collect()}
    batch = {}
    for r in staged.select("started_at").collect():
        d: dt.date = r["started_at"].date()
        batch[d] = batch.get(d, 0) + 1
    assert daily == batch
