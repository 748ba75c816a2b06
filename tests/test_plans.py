"""Physical plans: broadcast lookups, no cross products, Python only where needed."""

from __future__ import annotations

import pytest

from velostar.operators import analytics as A
from velostar.operators.cleaning import clean_trips
from velostar.operators.facts import fact_trips
from velostar.plans import jobs
from velostar.plans.warehouse import published_tables
from velostar.session import work_root
from velostar.sources import tables

from conftest import data_dir

# Jobs whose plans may hold a Python step: archive unpacking, and steps in order over days and pairs of stations.
PYTHON_JOBS = {"ingest_trip_archives", "archive_ingest_report", "load_report", "station_fill_levels", "rebalancing_moves"}
PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


def test_fact_uses_four_broadcast_lookups_and_one_shuffle(spark, source):
    jobs.refresh_warehouse(spark, source).collect()
    wh = published_tables(spark, work_root(spark, source))
    trips = jobs.stage_trips(spark, source)
    plan = plan_of(fact_trips(trips, wh))
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_cleaning_is_narrow_and_parses_once(spark, source):
    plan = plan_of(clean_trips(tables.ride_rows(spark, source)))
    assert "Exchange" not in plan
    assert plan.count("Generate") == 1
    assert plan.count("RLIKE") == 2


def test_year_filter_reaches_the_fact_scan(spark, source):
    jobs.refresh_warehouse(spark, source).collect()
    wh = published_tables(spark, work_root(spark, source))
    plan = plan_of(A.daily_trips_rain(wh, 2023))
    assert "GreaterThanOrEqual(date_sk,20230101)" in plan and "LessThanOrEqual(date_sk,20231231)" in plan


STREAM_JOBS = {"stream_trip_staging", "stream_daily_trip_counts", "stream_hourly_station_starts",
               "stream_current_weather"}
ALL_JOBS = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
)


@pytest.mark.parametrize("name", [n for n in ALL_JOBS if n not in STREAM_JOBS])
def test_no_cross_products_and_python_only_where_needed(spark, source, name):
    plan = plan_of(getattr(jobs, name)(spark, source))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_JOBS:
        assert not any(node in plan for node in PYTHON_NODES), plan
