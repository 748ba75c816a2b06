"""One job per published query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is a folder holding the raw tables as ``<name>.parquet``.
Jobs that write (staging, warehouse, streaming) keep their tables below the
session's shared checkpoint folder, in a sub-folder per source folder (see
``velostar.session.work_root``).  Profiles of staged trips read the staged
table, staging it first when it is missing or was built from other raw files
(``current_staged_trips``); analyses read the published warehouse, rebuilt
first under the same rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators import analytics as A
from velostar.operators import approximate as X
from velostar.operators import fleet as FL
from velostar.operators import forecast as FC
from velostar.operators import observations as O
from velostar.operators import profiling as P
from velostar.operators import rebalancing as R
from velostar.operators import stats as T
from velostar.operators import versions as V
from velostar.operators.cleaning import box_ok, duration_ok, prepare_trips, required_ok
from velostar.operators.cleaning import cleaning_funnel as _cleaning_funnel
from velostar.operators.facts import fact_drop_report as _fact_drop_report
from velostar.operators.keys import check_primary_keys as _check_primary_keys
from velostar.plans import ingest as I
from velostar.plans import staging as S
from velostar.plans import storage
from velostar.plans import warehouse as W
from velostar.session import work_root
from velostar.sources import tables
from velostar.sources import weather as WX
from velostar.streaming import trips as ST
from velostar.streaming import weather as SW

# The monthly file used for trial loads and single-month reloads.
TRIAL_FILE = "JC-202307-bikeshare-tripdata.csv"
# The year the rain analyses look at.
ANALYSIS_YEAR = 2023
# The year whose demand is forecast from the years before it.
FORECAST_YEAR = 2025


def _work(spark: SparkSession, source_dir: str) -> str:
    return work_root(spark, source_dir)


def _warehouse(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return W.current_warehouse(spark, source_dir, _work(spark, source_dir))


def _trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.current_staged_trips(spark, source_dir, _work(spark, source_dir))


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.ride_rows(spark, source_dir)


# ------------------------------------------------------------------ staging


def stage_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean every raw trip row and replace the staged trips table with the result."""
    return S.stage_trips(spark, source_dir, _work(spark, source_dir))


def stage_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """One staged row per date from the daily weather documents, newest fetch winning."""
    return S.stage_weather(spark, source_dir, _work(spark, source_dir))


def cleaning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trip rows remaining after each staging rule, in rule order."""
    return _cleaning_funnel(_raw(spark, source_dir))


def reload_trip_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the staged rows of one monthly file and return them; safe to rerun."""
    return S.reload_trip_month(spark, source_dir, _work(spark, source_dir), TRIAL_FILE)


def sample_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 10,000 raw rows of one monthly file, as a trial sample."""
    return S.sample_rows(spark, source_dir, TRIAL_FILE, 10_000)


def trial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the trial sample and replace the trial staging table with it."""
    return S.trial_load(spark, source_dir, _work(spark, source_dir), TRIAL_FILE, 10_000)


def parse_current_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good current-weather polls as observations; failed responses are quarantined."""
    return S.parse_current_weather(spark, source_dir, _work(spark, source_dir))


# ------------------------------------------------------- ingest and fetches


def ingest_trip_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpack the landed ZIP archives and stage their cleaned rides per archive path."""
    return I.ingest_trip_archives(spark, source_dir, _work(spark, source_dir))


def archive_ingest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per archive: whether it opened, the member read, records read and kept."""
    return I.archive_ingest_report(spark, source_dir)


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of every requested archive url: loaded, missing, http_error or failed."""
    return I.load_report(spark, source_dir)


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trip records carried by each monthly source file."""
    return P.source_row_counts(_raw(spark, source_dir))


# ---------------------------------------------------------------- warehouse


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the five dimensions and the fact, check keys, publish all together."""
    return W.refresh_warehouse(spark, source_dir, _work(spark, source_dir))


def load_archives_into_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """A warehouse of its own over monthly files and landed archives together; returns its fact."""
    return W.load_archives_into_warehouse(spark, source_dir, _work(spark, source_dir))


def build_dim_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations seen at either end of a staged ride: greatest name, mean coordinates."""
    return _warehouse(spark, source_dir)["dim_station"]


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of every date on which a staged ride starts or ends."""
    return _warehouse(spark, source_dir)["dim_date"]


def build_dim_bike(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bike types found in staged rides, keyed in text order."""
    return _warehouse(spark, source_dir)["dim_bike"]


def build_dim_user_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rider types found in staged rides, keyed in text order."""
    return _warehouse(spark, source_dir)["dim_user_type"]


def build_dim_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged weather day with its date key and rain class."""
    return _warehouse(spark, source_dir)["dim_weather"]


def build_fact_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip count and exact duration measures per date, station, bike, rider and weather key."""
    return _warehouse(spark, source_dir)["fact_trips"]


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and repeated key values per warehouse table and key."""
    return _check_primary_keys(_warehouse(spark, source_dir))


def fact_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rides per first missing dimension match, and how many reach the fact."""
    wh = _warehouse(spark, source_dir)
    return _fact_drop_report(_trips(spark, source_dir), wh["dim_station"], S.staged_weather_view(spark, source_dir))


def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spot check: fact rows, the trips they hold, and stations."""
    wh = _warehouse(spark, source_dir)
    fact = wh["fact_trips"].agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum("trip_count"), F.lit(0)).cast("bigint").alias("total_trips"),
    )
    # Counting a written dimension reads only Parquet footers.
    return fact.withColumn("station_rows", F.lit(wh["dim_station"].count()).cast("bigint"))


def station_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten stations of the station dimension by name."""
    return P.station_preview(_warehouse(spark, source_dir)["dim_station"], 10)


# ------------------------------------------------------- warehouse analyses


def trips_by_bike_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per bike type (summed trip counts, not fact rows)."""
    return A.trips_by_bike_type(_warehouse(spark, source_dir))


def daily_trips_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per start day beside that day's maximum temperature and rainfall."""
    return A.daily_trips_weather(_warehouse(spark, source_dir))


def seasonal_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips and maximum temperature as one series per year."""
    return A.seasonal_trend(_warehouse(spark, source_dir))


def daily_trips_rain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per start day of the analysis year with rainfall and rain class."""
    return A.daily_trips_rain(_warehouse(spark, source_dir), ANALYSIS_YEAR)


def avg_daily_trips_by_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily trips per stored rain class in the analysis year."""
    return A.avg_daily_trips_by_condition(_warehouse(spark, source_dir), ANALYSIS_YEAR)


def avg_daily_trips_by_rain_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """How rain changes daily ridership: mean daily trips per rain class from rainfall."""
    return A.avg_daily_trips_by_rain_bucket(_warehouse(spark, source_dir), ANALYSIS_YEAR, 5.0)


def temperature_band_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips per 5-degree band of maximum temperature."""
    return A.temperature_band_demand(_warehouse(spark, source_dir))


def member_share_by_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of trips made by members under each rain class."""
    return A.member_share_by_condition(_warehouse(spark, source_dir))


def monthly_trips_by_bike_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and riding minutes per start month and bike type."""
    return A.monthly_trips_by_bike_type(_warehouse(spark, source_dir))


def calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and minutes per day, month, quarter, year and overall."""
    return A.calendar_rollup(_warehouse(spark, source_dir))


def calendar_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension with quarter, ISO week and ISO year."""
    return A.calendar_hierarchy(_warehouse(spark, source_dir)["dim_date"])


def hourly_trips_by_rain_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides per start hour on dry, light-rain and heavy-rain days, per ride day."""
    wh = _warehouse(spark, source_dir)
    return A.hourly_trips_by_rain_class(_trips(spark, source_dir), wh["dim_weather"])


def rain_trips_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of daily rainfall and daily trips in the analysis year."""
    daily = A.daily_trips_rain(_warehouse(spark, source_dir), ANALYSIS_YEAR)
    return T.correlation(daily, "precipitation_mm", "trips")


def demand_weather_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of daily trips on maximum temperature, rainfall and weekend."""
    daily = A.daily_trips_weather(_warehouse(spark, source_dir)).filter(
        F.col("temp_max_celsius").isNotNull() & F.col("precipitation_mm").isNotNull()
    )
    weekend = (F.weekday("date_key") >= 5).cast("double")
    terms = [
        ("temp_max_celsius", F.col("temp_max_celsius")),
        ("precipitation_mm", F.col("precipitation_mm")),
        ("weekend", weekend),
    ]
    return T.least_squares(daily, "trips", terms)


# ------------------------------------------------------- rides and stations


def unique_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest published version of every staged ride, kept as a table beside the staged trips."""
    return storage.replace_table(V.unique_trips(_trips(spark, source_dir)), f"{_work(spark, source_dir)}/unique_trips")


def trips_with_current_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged ride with the temperature and wind last observed in the hour before it started."""
    observed = WX.earliest_observation_per_time(WX.observation_rows(WX.parse_polls(tables.weather_polls(spark, source_dir))))
    by_hour = storage.replace_table(O.observations_by_hour(observed), f"{_work(spark, source_dir)}/observations_by_hour")
    return O.with_last_observation(_trips(spark, source_dir), by_hour)


def build_station_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every name a station has borne, with the dates from and to which it held."""
    return storage.replace_table(V.station_history(_trips(spark, source_dir)), f"{_work(spark, source_dir)}/station_history")


def station_fill_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes at each station per day, and the days on which it ran full or empty."""
    return R.station_fill_levels(_trips(spark, source_dir), tables.station_capacity(spark, source_dir))


def rebalancing_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the bikes to bring from stations that gained some to near ones that lost some."""
    trips = _trips(spark, source_dir)
    near = storage.replace_table(R.near_stations(R.station_positions(trips), 1000), f"{_work(spark, source_dir)}/near_stations")
    return R.rebalancing_moves(trips, near)


def recover_off_dock_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides dropped only for a missing station id, given the nearest station within 200 metres."""
    work = _work(spark, source_dir)
    cells = storage.replace_table(FL.stations_by_cell(R.station_positions(_trips(spark, source_dir)), 200), f"{work}/stations_by_cell")
    return storage.replace_table(FL.recover_off_dock_rides(_raw(spark, source_dir), cells, 200), f"{work}/recovered_rides")


def propose_new_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty places for new stations, where most bikes are taken or left away from any station."""
    points = FL.off_dock_points(_raw(spark, source_dir), R.station_positions(_trips(spark, source_dir)))
    return FL.propose_new_stations(storage.replace_table(points, f"{_work(spark, source_dir)}/off_dock_points"), 20)


def bikes_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the most bikes out at one moment and when, to size the fleet."""
    return FL.bikes_in_use(unique_trips(spark, source_dir))


def station_stock_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes and free docks each station needs at midnight to last through 95 of 100 days."""
    return FL.station_stock_plan(unique_trips(spark, source_dir), tables.station_capacity(spark, source_dir), 95)


def forecast_daily_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per day of the forecast year beside what the years before it let expect."""
    return FC.forecast_daily_trips(_trips(spark, source_dir), S.staged_weather_view(spark, source_dir), FORECAST_YEAR)


# ------------------------------------------------------------------ weather


def weather_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates and measures whose value changed between weather fetches."""
    return WX.weather_revisions(tables.weather_docs(spark, source_dir))


def weather_missing_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of 2022-2025 without a staged weather row or with a missing measure."""
    return WX.weather_missing_days(S.staged_weather_view(spark, source_dir))


def describe_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, spread, quartiles and extremes of each weather measure, rounded."""
    staged = S.staged_weather_view(spark, source_dir)
    described = T.describe_columns(staged, list(WX.MEASURES), "measure")
    return T.round_stats(T.with_every_group(described, "measure", list(WX.MEASURES)), 2)


def weather_poll_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: current-weather polls, polls landed over an hour late, longest delay."""
    return WX.poll_latency(tables.weather_polls(spark, source_dir))


# ------------------------------------------------------------ raw profiles


def repeated_ride_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ride ids on more than one raw row: copies, distinct variants and files."""
    return P.repeated_ride_ids(_raw(spark, source_dir))


def late_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly file, rows that started in another month, and how late."""
    return P.late_trip_rows(_raw(spark, source_dir))


def schema_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: position, stored type and present values."""
    return P.schema_profile(_raw(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: missing values (null, NaN or a null token)."""
    return P.null_counts(_raw(spark, source_dir))


def coordinate_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start-coordinate ranges before and after the service-area rule."""
    return P.coordinate_bounds(_raw(spark, source_dir))


def describe_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration statistics before (every parsed row) and after cleaning.

    Raw rows are parsed once, into a table of their durations and whether they pass every
    rule; the passes over it that exact quantiles take are then cheap.
    """
    p = prepare_trips(_raw(spark, source_dir)).filter(F.col("duration_minutes").isNotNull())
    kept = (duration_ok() & required_ok() & box_ok()).alias("kept")
    durations = storage.replace_table(p.select("duration_minutes", kept), f"{_work(spark, source_dir)}/durations")
    stages = F.when(F.col("kept"), F.array(F.lit("before"), F.lit("after"))).otherwise(F.array(F.lit("before")))
    tagged = durations.select(F.explode(stages).alias("stage"), "duration_minutes")
    return T.with_every_group(T.describe(tagged, "duration_minutes", ["stage"]), "stage", ["before", "after"])


# ---------------------------------------------------------- staged profiles


def trips_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rides per hour of the day they start."""
    return P.trips_by_hour(_trips(spark, source_dir))


def trips_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rides per start weekday, Monday first, with short labels."""
    return P.trips_by_weekday(_trips(spark, source_dir))


def weekday_hour_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rides per weekday and start hour: the weekly demand profile."""
    return P.weekday_hour_matrix(_trips(spark, source_dir))


def start_point_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged start points per 0.001-degree cell: where rides start."""
    return P.start_point_density(_trips(spark, source_dir), 0.001)


def top_start_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest start station names."""
    return P.top_start_stations(_trips(spark, source_dir), 10)


def station_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station: rides starting and ending there and the net bikes gained."""
    return P.station_net_flow(_trips(spark, source_dir))


def station_daily_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day: starts, ends and net bikes gained, for rebalancing."""
    return P.station_daily_net_flow(_trips(spark, source_dir))


def station_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per start station: rides per weekday and hour and their share, to tell commuter stations from leisure ones."""
    return P.station_weekday_profile(_trips(spark, source_dir))


def station_pair_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean minutes between every pair of stations: the origin-destination matrix."""
    return P.station_pair_flows(_trips(spark, source_dir))


def rides_by_bike_type_and_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rides per bike type and start hour."""
    return P.rides_by_bike_type_and_hour(_trips(spark, source_dir))


def duration_stats_by_rider_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration statistics per rider type."""
    trips = _trips(spark, source_dir).filter(F.col("member_casual").isNotNull())
    return T.describe(trips, "duration_minutes", ["member_casual"])


def trip_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Great-circle kilometres of every staged ride."""
    return P.trip_distance(_trips(spark, source_dir))


def station_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per start station: distinct names and latitudes and its first recorded name."""
    return P.station_consistency(_trips(spark, source_dir))


def renamed_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start stations recorded under more than one name, with the names."""
    return P.renamed_stations(_trips(spark, source_dir))


def top_jitter_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five start stations with the most distinct recorded latitudes."""
    return P.top_jitter_stations(_trips(spark, source_dir), 5)


def category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rides per bike type and per rider type, as found in the data."""
    return P.category_counts(_trips(spark, source_dir))


def rider_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of staged rides per rider type."""
    return P.rider_type_share(_trips(spark, source_dir))


def duration_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty equal-width bins of ride durations under an hour."""
    return P.duration_histogram(_trips(spark, source_dir), 60.0, 30)


# ------------------------------------------------------------- approximate


def approx_duration_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles of staged durations from fixed-memory summaries."""
    return X.approx_quartiles(_trips(spark, source_dir), "duration_minutes")


def approx_distinct_stations_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct start stations active each day, estimated with HyperLogLog++."""
    day = F.to_date("started_at").alias("date_key")
    return X.approx_distinct_per_group(_trips(spark, source_dir), day, "start_station_id", "stations_est")


def approx_busiest_start_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty busiest start stations from one pass with a frequent-items sketch."""
    top = X.heavy_hitters(_trips(spark, source_dir), "start_station_id", 20)
    return top.select(F.col("key").alias("start_station_id"), F.col("estimate").alias("trips_est"))


# ---------------------------------------------------------------- streams


def stream_trip_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage raw trip rows read as a stream, exactly once across restarts."""
    return ST.stream_trip_staging(spark, source_dir, _work(spark, source_dir))


def stream_daily_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running count of staged trips per start date from the stream, late rows included."""
    return ST.stream_daily_trip_counts(spark, source_dir, _work(spark, source_dir))


def stream_hourly_station_starts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged ride starts per station and clock hour from the stream."""
    return ST.stream_hourly_station_starts(spark, source_dir, _work(spark, source_dir))


def stream_current_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """One observation per observation time from the polls read as a stream."""
    return SW.stream_current_weather(spark, source_dir, _work(spark, source_dir))


def stream_poll_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected current-weather polls with the reason, each once, from the polls read as a stream."""
    return SW.stream_poll_quarantine(spark, source_dir, _work(spark, source_dir))
