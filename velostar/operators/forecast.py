"""Forecast of daily trips from past rides, the calendar and the weather."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.operators.stats import least_squares

WEATHER_MEASURES = ("temp_max_celsius", "precipitation_mm")


def _terms(year: int) -> list[tuple[str, Column]]:
    """What a day's demand is explained by: weekday, season, weather and growth."""
    angle = F.dayofyear("date_key") * (2 * math.pi / 365.25)
    return [
        *[(f"weekday_{n}", (F.weekday("date_key") == n).cast("double")) for n in range(6)],
        *[(f"{name}_{n}", wave(angle * n)) for n in (1, 2) for name, wave in (("sin", F.sin), ("cos", F.cos))],
        ("temperature", F.col("temp_max_celsius")),
        ("rain", F.col("precipitation_mm")),
        ("wet_day", (F.col("precipitation_mm") > 0).cast("double")),
        ("heavy_rain", (F.col("precipitation_mm") > 5).cast("double")),
        ("years", F.datediff("date_key", F.lit(dt.date(year, 1, 1))) / 365.25),
    ]


def _days(weather: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every date of a span with its weather; what is missing takes the month's usual value."""
    every = weather.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date_key"))
    known = weather.select(F.to_date("date_key").alias("date_key"), *WEATHER_MEASURES)
    days = every.join(known, "date_key", "left")
    month = Window.partitionBy(F.month("date_key"))
    usual = [F.coalesce(c, F.avg(c).over(month)).alias(c) for c in WEATHER_MEASURES]
    return days.select("date_key", *usual).fillna(0.0, list(WEATHER_MEASURES))


def forecast_daily_trips(trips: DataFrame, weather: DataFrame, year: int, history_years: int = 3) -> DataFrame:
    """Trips per date of a year beside what earlier rides let expect.

    A least-squares model is fitted to the ``history_years`` before the year, from their
    first date with rides on; rides of the year itself never enter it.  Weather may be
    that of the forecast date, as a weather forecast would give it.  Without enough
    history to fit the model, the mean of the days known is expected; without any, 0.
    """
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    earliest = dt.date(year - history_years, 1, 1)
    # One row per date from here on.
    counts = trips.groupBy(F.to_date("started_at").alias("date_key")).agg(F.count(F.lit(1)).alias("trips"))
    past = counts.filter((F.col("date_key") >= F.lit(earliest)) & (F.col("date_key") < F.lit(start)))
    first, total = past.agg(F.min("date_key"), F.sum("trips")).first()
    days = _days(weather, first or start, end).join(counts, "date_key", "left").fillna(0, ["trips"])
    terms, expected = _terms(year), F.lit(0.0)
    if first is not None:
        fitted = {r.term: r.coefficient for r in least_squares(days.filter(F.col("date_key") < F.lit(start)), "trips", terms).collect()}
        if None in fitted.values():
            expected = F.lit(total / (start - first).days)
        else:
            expected = sum((F.lit(fitted[name]) * term for name, term in terms), F.lit(fitted["intercept"]))
    return days.filter(F.col("date_key") >= F.lit(start)).select(
        "date_key", F.col("trips").cast("bigint"), F.greatest(expected, F.lit(0.0)).alias("forecast")
    )
