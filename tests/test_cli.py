"""The command-line entry point."""

from __future__ import annotations

from velostar.__main__ import job_names, main
from velostar.plans import jobs

from conftest import data_dir


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "refresh_warehouse" in out and "avg_daily_trips_by_rain_bucket" in out
    assert len(job_names()) >= 71


def test_run_job_to_parquet(spark, tmp_path):
    target = str(tmp_path / "out")
    assert main(["trips_by_hour", data_dir("sf0.001"), "--output", target]) == 0
    rows = spark.read.parquet(target).collect()
    assert rows and sum(r["trips"] for r in rows) == jobs.stage_trips(spark, data_dir("sf0.001")).count()
