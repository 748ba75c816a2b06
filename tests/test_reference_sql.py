"""Each job against its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from velostar.operators import analytics, cleaning, dimensions, facts, fleet, observations, profiling, stats, versions
from velostar.plans import jobs, staging
from velostar.sources import weather
from velostar.streaming import trips as stream_trips

from conftest import assert_same_rows, data_dir

CASES = {
    "stage_trips": (jobs.stage_trips, cleaning.STAGED_TRIPS_SQL),
    "cleaning_funnel": (jobs.cleaning_funnel, cleaning.CLEANING_FUNNEL_SQL),
    "coordinate_bounds": (jobs.coordinate_bounds, cleaning.COORDINATE_BOUNDS_SQL),
    "stage_daily_weather": (jobs.stage_daily_weather, weather.STAGED_DAILY_WEATHER_SQL),
    "weather_revisions": (jobs.weather_revisions, weather.WEATHER_REVISIONS_SQL),
    "weather_poll_latency": (jobs.weather_poll_latency, weather.POLL_LATENCY_SQL),
    "weather_missing_days": (jobs.weather_missing_days, weather.WEATHER_MISSING_DAYS_SQL),
    "describe_weather": (jobs.describe_weather, weather.DESCRIBE_WEATHER_SQL),
    "parse_current_weather": (jobs.parse_current_weather, weather.CURRENT_OBSERVATIONS_SQL),
    "stream_current_weather": (jobs.stream_current_weather, weather.EARLIEST_OBSERVATION_SQL),
    "stream_poll_quarantine": (jobs.stream_poll_quarantine, weather.REJECTED_POLLS_SQL),
    "trips_with_current_weather": (jobs.trips_with_current_weather, observations.TRIPS_WITH_CURRENT_WEATHER_SQL),
    "unique_trips": (jobs.unique_trips, versions.UNIQUE_TRIPS_SQL),
    "bikes_in_use": (jobs.bikes_in_use, fleet.BIKES_IN_USE_SQL),
    "station_stock_plan": (jobs.station_stock_plan, fleet.STATION_STOCK_PLAN_SQL),
    "recover_off_dock_rides": (jobs.recover_off_dock_rides, fleet.RECOVERED_RIDES_SQL),
    "build_station_history": (jobs.build_station_history, versions.STATION_HISTORY_SQL),
    "build_dim_station": (jobs.build_dim_station, dimensions.DIM_STATION_SQL),
    "build_dim_date": (jobs.build_dim_date, dimensions.DIM_DATE_SQL),
    "build_dim_bike": (jobs.build_dim_bike, dimensions.DIM_BIKE_SQL),
    "build_dim_user_type": (jobs.build_dim_user_type, dimensions.DIM_USER_TYPE_SQL),
    "build_dim_weather": (jobs.build_dim_weather, dimensions.DIM_WEATHER_SQL),
    "build_fact_trips": (jobs.build_fact_trips, facts.FACT_TRIPS_SQL),
    "fact_drop_report": (jobs.fact_drop_report, facts.FACT_DROP_REPORT_SQL),
    "warehouse_row_counts": (jobs.warehouse_row_counts, facts.WAREHOUSE_ROW_COUNTS_SQL),
    "trips_by_bike_type": (jobs.trips_by_bike_type, analytics.TRIPS_BY_BIKE_TYPE_SQL),
    "daily_trips_weather": (jobs.daily_trips_weather, analytics.DAILY_TRIPS_WEATHER_SQL),
    "seasonal_trend": (jobs.seasonal_trend, analytics.SEASONAL_TREND_SQL),
    "daily_trips_rain": (jobs.daily_trips_rain, analytics.DAILY_TRIPS_RAIN_SQL),
    "avg_daily_trips_by_condition": (jobs.avg_daily_trips_by_condition, analytics.AVG_DAILY_TRIPS_BY_CONDITION_SQL),
    "avg_daily_trips_by_rain_bucket": (
        jobs.avg_daily_trips_by_rain_bucket, analytics.AVG_DAILY_TRIPS_BY_RAIN_BUCKET_SQL),
    "temperature_band_demand": (jobs.temperature_band_demand, analytics.TEMPERATURE_BAND_DEMAND_SQL),
    "member_share_by_condition": (jobs.member_share_by_condition, analytics.MEMBER_SHARE_BY_CONDITION_SQL),
    "monthly_trips_by_bike_type": (jobs.monthly_trips_by_bike_type, analytics.MONTHLY_TRIPS_BY_BIKE_TYPE_SQL),
    "calendar_rollup": (jobs.calendar_rollup, analytics.CALENDAR_ROLLUP_SQL),
    "calendar_hierarchy": (jobs.calendar_hierarchy, analytics.CALENDAR_HIERARCHY_SQL),
    "hourly_trips_by_rain_class": (jobs.hourly_trips_by_rain_class, analytics.HOURLY_TRIPS_BY_RAIN_CLASS_SQL),
    "trips_by_hour": (jobs.trips_by_hour, profiling.TRIPS_BY_HOUR_SQL),
    "trips_by_weekday": (jobs.trips_by_weekday, profiling.TRIPS_BY_WEEKDAY_SQL),
    "weekday_hour_matrix": (jobs.weekday_hour_matrix, profiling.WEEKDAY_HOUR_MATRIX_SQL),
    "start_point_density": (jobs.start_point_density, profiling.START_POINT_DENSITY_SQL),
    "top_start_stations": (jobs.top_start_stations, profiling.TOP_START_STATIONS_SQL),
    "station_net_flow": (jobs.station_net_flow, profiling.STATION_NET_FLOW_SQL),
    "station_daily_net_flow": (jobs.station_daily_net_flow, profiling.STATION_DAILY_NET_FLOW_SQL),
    "station_weekday_profile": (jobs.station_weekday_profile, profiling.STATION_WEEKDAY_PROFILE_SQL),
    "station_pair_flows": (jobs.station_pair_flows, profiling.STATION_PAIR_FLOWS_SQL),
    "rides_by_bike_type_and_hour": (jobs.rides_by_bike_type_and_hour, profiling.RIDES_BY_BIKE_TYPE_AND_HOUR_SQL),
    "trip_distance": (jobs.trip_distance, profiling.TRIP_DISTANCE_SQL),
    "station_consistency": (jobs.station_consistency, profiling.STATION_CONSISTENCY_SQL),
    "renamed_stations": (jobs.renamed_stations, profiling.RENAMED_STATIONS_SQL),
    "top_jitter_stations": (jobs.top_jitter_stations, profiling.TOP_JITTER_STATIONS_SQL),
    "category_counts": (jobs.category_counts, profiling.CATEGORY_COUNTS_SQL),
    "rider_type_share": (jobs.rider_type_share, profiling.RIDER_TYPE_SHARE_SQL),
    "duration_histogram": (jobs.duration_histogram, profiling.DURATION_HISTOGRAM_SQL),
    "source_row_counts": (jobs.source_row_counts, profiling.SOURCE_ROW_COUNTS_SQL),
    "repeated_ride_ids": (jobs.repeated_ride_ids, profiling.REPEATED_RIDE_IDS_SQL),
    "late_trip_rows": (jobs.late_trip_rows, profiling.LATE_TRIP_ROWS_SQL),
    "null_counts": (jobs.null_counts, profiling.NULL_COUNTS_SQL),
    "schema_profile": (jobs.schema_profile, profiling.SCHEMA_PROFILE_SQL),
    "describe_duration": (jobs.describe_duration, stats.DESCRIBE_DURATION_SQL),
    "duration_stats_by_rider_type": (jobs.duration_stats_by_rider_type, stats.DURATION_STATS_BY_RIDER_TYPE_SQL),
    "rain_trips_correlation": (jobs.rain_trips_correlation, stats.RAIN_TRIPS_CORRELATION_SQL),
    "sample_rows": (jobs.sample_rows, staging.SAMPLE_ROWS_SQL),
    "trial_load": (jobs.trial_load, staging.TRIAL_LOAD_SQL),
    "reload_trip_month": (jobs.reload_trip_month, staging.RELOADED_MONTH_SQL),
    "stream_trip_staging": (jobs.stream_trip_staging, cleaning.STAGED_TRIPS_SQL),
    "stream_daily_trip_counts": (jobs.stream_daily_trip_counts, stream_trips.DAILY_TRIP_COUNTS_SQL),
    "stream_hourly_station_starts": (jobs.stream_hourly_station_starts, stream_trips.HOURLY_STATION_STARTS_SQL),
}

# Rounded statistics may land on either side of a rounding midpoint.
TOLERANCE = {"describe_weather": 0.0100001}

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    source = data_dir(scale)
    assert_same_rows(job(spark, source), source, sql, TOLERANCE.get(name, 1e-9))
