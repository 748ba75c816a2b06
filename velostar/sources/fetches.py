"""Outcome of every requested trip archive, from the fetch log.

A url is retried only after a network error (no HTTP status), at most three
times; an HTTP status is final.  The last attempt decides the outcome.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# fetch_sources runs in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def load_report(attempts: DataFrame, readable_archives: DataFrame) -> DataFrame:
    """One row per url: attempts, last status and outcome.

    ``readable_archives`` holds the ``url`` of every landed archive that opens
    and holds a CSV member.  Outcomes: ``loaded`` (200 and readable),
    ``failed`` (200 but not readable, or a network error last), ``missing``
    (404) and ``http_error`` (any other status).
    """
    last = F.max_by("http_status", "attempt")
    per_url = attempts.groupBy("url").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"), last.cast("int").alias("last_status")
    )
    ok = readable_archives.select("url").distinct().withColumn("readable", F.lit(True))
    j = per_url.join(ok, "url", "left")
    s = F.col("last_status")
    outcome = (
        F.when(s.isNull(), "failed")
        .when(s == 200, F.when(F.col("readable"), "loaded").otherwise("failed"))
        .when(s == 404, "missing")
        .otherwise("http_error")
    )
    return j.select("url", "attempts", "last_status", outcome.alias("outcome"))



def monthly_manifest(
    spark: SparkSession,
    template: str = "https://tripdata.example.org/JC-{month}-bikeshare-tripdata.csv.zip",
    first: str = "2022-01",
    last: str = "2025-12",
) -> DataFrame:
    """One row per month from ``first`` to ``last``: month (``YYYYMM``) and url.

    ``template`` holds ``{month}``, replaced by the zero-padded year and month.
    """
    before, after = template.split("{month}")
    months = spark.range(1).select(
        F.explode(
            F.sequence(
                F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("m")
    )
    month = F.date_format("m", "yyyyMM")
    return months.select(month.alias("month"), F.concat(F.lit(before), month, F.lit(after)).alias("url"))


FETCH_SCHEMA = (
    "url string, attempt int, requested_at timestamp_ntz, http_status int, error string, bytes bigint, "
    "content binary"
)


def _fetch_all(fetch: Callable[[str], tuple[int, bytes]], attempts: int, delay: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for url in pdf["url"]:
                for n in range(1, attempts + 1):
                    requested = pd.Timestamp.now()
                    try:
                        status, body = fetch(url)
                    except OSError as exc:
                        rows.append((url, n, requested, None, str(exc), None, None))
                        if n < attempts:
                            time.sleep(delay)
                        continue
                    ok = status == 200
                    rows.append((url, n, requested, status, None, len(body) if ok else None, body if ok else None))
                    break
            yield pd.DataFrame(rows, columns=["url", "attempt", "requested_at", "http_status", "error", "bytes",
                                              "content"])

    return run


def fetch_sources(
    manifest: DataFrame,
    fetch: Callable[[str], tuple[int, bytes]],
    attempts: int = 3,
    delay: float = 5.0,
    tasks: int | None = None,
) -> DataFrame:
    """Request every url of ``manifest`` on the executors; one row per attempt.

    ``fetch(url)`` returns ``(status, body)`` or raises ``OSError`` on a network
    error.  Only network errors are retried (``attempts`` in all, ``delay``
    seconds apart); any HTTP status is final.  The content of a 200 response is
    kept in ``content``; write the result once so nothing is fetched twice.
    """
    n = tasks or max(1, manifest.count())
    return manifest.select("url").repartition(n, "url").mapInPandas(_fetch_all(fetch, attempts, delay), FETCH_SCHEMA)
