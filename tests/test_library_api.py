"""Manifest, fetching with retries, free-form star queries and SQL over the warehouse."""

from __future__ import annotations

import sys
import uuid
from decimal import Decimal

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from velostar.operators import analytics as A
from velostar.plans import jobs
from velostar.plans.warehouse import published_tables
from velostar.session import work_root
from velostar.sources.fetches import fetch_sources, monthly_manifest

from builders import golden_source

# The fake fetch function below runs in Python workers, which cannot import
# this test module; ship its code with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_manifest_has_one_padded_url_per_month(spark):
    rows = monthly_manifest(spark, "https://files.invalid/JC-{month}.zip", "2022-01", "2025-12").collect()
    assert len(rows) == 48
    assert rows[0]["url"] == "https://files.invalid/JC-202201.zip" and rows[-1]["month"] == "202512"


def fake_fetch(url: str):
    """Made-up server: answers by the url's name, failing on the network where asked."""
    import os

    name = url.rsplit("/", 1)[1]
    if name.startswith("flaky"):
        marker = f"/tmp/{name}-{os.getpid()}"
        tries = int(open(marker).read()) if os.path.exists(marker) else 0
        with open(marker, "w") as f:
            f.write(str(tries + 1))
        if tries < 2:
            raise OSError("connection reset")
        return 200, b"zip"
    if name.startswith("down"):
        raise OSError("timed out")
    if name.startswith("gone"):
        return 404, b""
    if name.startswith("broken"):
        return 500, b"oops"
    return 200, b"zipzip"


def test_fetch_retries_network_errors_only(spark):
    flaky = f"flaky-{uuid.uuid4().hex}"
    manifest = spark.createDataFrame(
        [(u,) for u in ("https://f.invalid/ok", "https://f.invalid/gone", "https://f.invalid/broken",
                        "https://f.invalid/down", f"https://f.invalid/{flaky}")], "url string")
    rows = fetch_sources(manifest, fake_fetch, attempts=3, delay=0.0, tasks=1).collect()
    per_url = {}
    for r in rows:
        per_url.setdefault(r["url"].rsplit("/", 1)[1], []).append((r["attempt"], r["http_status"], r["bytes"]))
    assert per_url["ok"] == [(1, 200, 6)]
    assert per_url["gone"] == [(1, 404, None)]
    assert per_url["broken"] == [(1, 500, None)]
    assert per_url["down"] == [(1, None, None), (2, None, None), (3, None, None)]
    assert per_url[flaky] == [(1, None, None), (2, None, None), (3, 200, 3)]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    src = golden_source(str(tmp_path_factory.mktemp("wh")))
    jobs.refresh_warehouse(spark, src).collect()
    return published_tables(spark, work_root(spark, src))


def test_star_query_by_any_attributes(spark, warehouse):
    got = {(r["bike_type"], r["user_type"]): (r["trips"], r["total_minutes"])
           for r in A.star_query(warehouse, ["bike_type", "user_type"]).collect()}
    assert got == {("classic", "member"): (5, Decimal("122.00")), ("classic", "casual"): (1, Decimal("1440.00")),
                   ("electric", "casual"): (1, Decimal("20.00")), ("electric", "member"): (1, Decimal("1.01"))}
    wet = A.star_query(warehouse, ["weather_condition"], F.col("precipitation_mm") > 0, ("precipitation_mm",)).collect()
    assert {r["weather_condition"][0]: r["trips"] for r in wet} == {"2": 1, "3": 1}


def test_sql_over_warehouse(spark, warehouse):
    sql = ("SELECT b.bike_type, SUM(f.trip_count) AS trips FROM fact_trips f "
           "JOIN dim_bike b ON f.bike_sk = b.bike_sk GROUP BY b.bike_type")
    got = {r["bike_type"]: r["trips"] for r in A.query_warehouse(warehouse, sql).collect()}
    assert got == {"classic": 6, "electric": 2}
