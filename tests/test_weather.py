"""Daily weather documents and current-weather polls."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from velostar.plans import jobs
from velostar.sources import weather as W

from builders import POLL_SCHEMA, write_docs, write_table


def _doc(times, tmax, tmin, rain):
    """A made-up daily weather document with the four parallel arrays."""
    return {"daily": {"time": times, "temperature_2m_max": tmax, "temperature_2m_min": tmin,
                      "precipitation_sum": rain}}


def test_newest_fetch_wins_and_copies_add_nothing(spark, tmp_path):
    old = _doc(["2023-01-01", "2023-01-02"], [1.0, 2.0], [0.0, 0.5], [0.0, 1.0])
    new = _doc(["2023-01-02", "2023-01-03"], [2.5, 3.0], [0.5, None], [1.0, 0.0])
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    write_docs(str(tmp_path), [(1, t0, old), (2, t1, new), (2, t1, new)])
    got = {r["date_key"]: tuple(r)[1:] for r in jobs.stage_daily_weather(spark, str(tmp_path)).collect()}
    assert got == {"2023-01-01": (1.0, 0.0, 0.0), "2023-01-02": (2.5, 0.5, 1.0), "2023-01-03": (3.0, None, 0.0)}
    revs = [tuple(r) for r in jobs.weather_revisions(spark, str(tmp_path)).collect()]
    assert revs == [("2023-01-02", "temp_max_celsius", 2.0, 2.5, 2)]


def test_equal_fetch_time_goes_to_larger_doc_id(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    write_docs(str(tmp_path), [(7, t, _doc(["2023-01-01"], [1.0], [0.0], [0.0])),
                               (9, t, _doc(["2023-01-01"], [2.0], [0.0], [0.0]))])
    assert jobs.stage_daily_weather(spark, str(tmp_path)).first()["temp_max_celsius"] == 2.0


@pytest.mark.parametrize(
    "body",
    [
        json.dumps(_doc(["2023-01-01", "2023-01-02"], [1.0], [0.0, 0.0], [0.0, 0.0])),  # unequal arrays
        '{"daily": {"time": ["2023-01-01"]',  # truncated JSON
        json.dumps({"hourly": {}}),  # no daily object
    ],
)
def test_unreadable_document_fails_the_job(spark, tmp_path, body):
    write_docs(str(tmp_path), [(1, dt.datetime(2024, 1, 1), body)])
    with pytest.raises(Exception, match="unreadable daily weather document"):
        jobs.stage_daily_weather(spark, str(tmp_path)).collect()


def test_missing_days(spark, tmp_path):
    write_docs(str(tmp_path), [(1, dt.datetime(2024, 1, 1),
                                _doc(["2022-01-01", "2022-01-02"], [1.0, None], [0.0, 0.0], [0.0, None]))])
    rows = W.weather_missing_days(
        W.stage_daily_weather(spark.read.parquet(str(tmp_path / "weather_docs.parquet"))), "2022-01-01", "2022-01-03"
    ).orderBy("date_key").collect()
    assert [(str(r["date_key"]), r["missing_row"], r["missing_measures"]) for r in rows] == [
        ("2022-01-02", False, 2), ("2022-01-03", True, 3)]


def _poll(i, status, body, minute=0):
    t = dt.datetime(2024, 5, 1, 12, minute)
    return {"poll_id": i, "polled_at": t, "landed_at": t, "http_status": status, "body": body}


def _cw(time, temp=10.0, wind=5.0):
    return json.dumps({"current_weather": {"time": time, "temperature": temp, "windspeed": wind}})


def test_polls_are_quarantined_or_parsed(spark, tmp_path):
    # Made-up poll responses: good, throttled, truncated, HTML, numeric time and null temperature.
    rows = [
        _poll(1, 200, _cw("2024-05-01T12:00")),
        _poll(1, 200, _cw("2024-05-01T12:00")),
        _poll(2, 429, json.dumps({"error": True, "reason": "Too many requests"})),
        _poll(3, 200, '{"current_weather": {"time": "2024-05-01T12:15"'),
        _poll(4, 502, "<html><body>Bad gateway</body></html>"),
        _poll(5, 200, json.dumps({"current_weather": {"time": 12}})),
        _poll(6, 200, json.dumps({"current_weather": {"time": "2024-05-01T12:00", "temperature": None,
                                                        "windspeed": 3.0}}), minute=5),
    ]
    write_table(str(tmp_path), "weather_polls", rows, POLL_SCHEMA)
    got = sorted(tuple(r) for r in jobs.parse_current_weather(spark, str(tmp_path)).collect())
    assert [g[:5] for g in got] == [(1, "New York", 10.0, 5.0, "2024-05-01T12:00"),
                                    (6, "New York", None, 3.0, "2024-05-01T12:00")]
    # A rerun appends nothing new to the current-weather table.
    jobs.parse_current_weather(spark, str(tmp_path)).collect()
    best = [tuple(r) for r in jobs.stream_current_weather(spark, str(tmp_path)).collect()]
    assert len(best) == 1 and best[0][2] == 10.0
