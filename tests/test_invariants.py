"""Relations that must hold between queries, on tables with nulls, copies and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from velostar.plans import jobs

from conftest import data_dir


@pytest.fixture(scope="module")
def source():
    return data_dir("odd")


def _total(df, col="trips"):
    return df.agg(F.sum(col)).first()[0]


def test_counts_agree(spark, source):
    staged = jobs.stage_trips(spark, source).count()
    funnel = {r["rule"]: r["rows_after"] for r in jobs.cleaning_funnel(spark, source).collect()}
    assert funnel["bounding_box"] == staged
    assert funnel["raw"] >= funnel["duration"] >= funnel["required_columns"] >= funnel["bounding_box"]
    assert _total(jobs.trips_by_hour(spark, source)) == staged
    assert _total(jobs.trips_by_weekday(spark, source)) == staged
    assert _total(jobs.weekday_hour_matrix(spark, source)) == staged
    assert _total(jobs.start_point_density(spark, source)) == staged
    assert _total(jobs.station_daily_net_flow(spark, source), "net") == 0
    assert _total(jobs.station_net_flow(spark, source), "net") == 0
    assert _total(jobs.station_pair_flows(spark, source)) == staged
    profile = jobs.station_weekday_profile(spark, source)
    assert _total(profile) == staged
    shares = profile.groupBy("start_station_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in shares)
    drops = {r["reason"]: r["trips"] for r in jobs.fact_drop_report(spark, source).collect()}
    assert sum(drops.values()) == staged
    assert _total(jobs.build_fact_trips(spark, source), "trip_count") == drops["kept"]
    assert jobs.warehouse_row_counts(spark, source).first()["total_trips"] == drops["kept"]
    assert _total(jobs.trips_by_bike_type(spark, source)) == drops["kept"]
    raw = spark.read.parquet(f"{source}/ride_csv_rows.parquet").count()
    assert _total(jobs.source_row_counts(spark, source), "rows") == raw


def test_profiles_cover_every_row(spark, source):
    raw = spark.read.parquet(f"{source}/ride_csv_rows.parquet").count()
    present = {r["column_name"]: r["non_null"] for r in jobs.schema_profile(spark, source).collect()}
    missing = {r["column_name"]: r["missing"] for r in jobs.null_counts(spark, source).collect()}
    assert present.keys() == missing.keys()
    assert all(present[c] + missing[c] == raw for c in present)


def test_keys_are_dense_and_unique(spark, source):
    for job, key in ((jobs.build_dim_station, "station_sk"), (jobs.build_dim_bike, "bike_sk"),
                     (jobs.build_dim_user_type, "user_sk"), (jobs.build_dim_weather, "weather_sk")):
        keys = sorted(r[key] for r in job(spark, source).select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
    assert all(r["null_keys"] == 0 and r["duplicate_keys"] == 0
               for r in jobs.check_primary_keys(spark, source).collect())


def test_histogram_and_shares(spark, source):
    staged = jobs.stage_trips(spark, source)
    short = staged.filter("duration_minutes < 60").count()
    hist = jobs.duration_histogram(spark, source).collect()
    assert len(hist) == 30 and sum(r["trips"] for r in hist) == short
    shares = jobs.rider_type_share(spark, source).collect()
    assert abs(sum(r["share_pct"] for r in shares) - 100) <= 0.1 * len(shares)


def test_rerun_is_identical(spark, source):
    first = sorted(tuple(r) for r in jobs.build_fact_trips(spark, source).collect())
    jobs.refresh_warehouse(spark, source).collect()
    again = sorted(tuple(r) for r in jobs.build_fact_trips(spark, source).collect())
    assert first == again
