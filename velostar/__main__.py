"""Run one job from the command line.

    python -m velostar --list
    python -m velostar refresh_warehouse /data/bikeshare/raw
    python -m velostar avg_daily_trips_by_rain_bucket /data/bikeshare/raw --show 20
    python -m velostar station_daily_net_flow /data/bikeshare/raw --output /data/reports/net_flow

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
options and ``spark-defaults.conf`` apply (set ``spark.checkpoint.dir`` to shared
storage on a cluster).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from velostar.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="velostar", description="Run a bike-share warehouse job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--output", help="write the result as Parquet to this folder instead of printing")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()[0]
            print(f"{name:34s} {doc}")
        return 0
    if not args.job or not args.source_dir:
        parser.error("a job and a source folder are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"velostar-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
