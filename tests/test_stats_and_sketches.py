"""Statistics against NumPy, and approximate aggregates against exact answers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velostar.operators import approximate as X
from velostar.operators import profiling as P
from velostar.operators import stats as T


def test_describe_matches_numpy(spark):
    values = [1.0, 2.0, 3.0, 10.0, 2.5, 2.5, -4.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    r = T.describe(df, "x").first()
    a = np.array(values)
    assert r["count"] == len(values)
    assert r["mean"] == pytest.approx(a.mean())
    assert r["stddev"] == pytest.approx(a.std(ddof=1))
    assert [r["q25"], r["q50"], r["q75"]] == pytest.approx(list(np.quantile(a, [0.25, 0.5, 0.75])))
    single = T.describe(spark.createDataFrame([(5.0,)], "x double"), "x").first()
    assert single["stddev"] is None and single["q50"] == 5.0


def test_least_squares_matches_numpy(spark):
    rng = random.Random(7)
    rows = []
    for i in range(200):
        t, p, w = rng.uniform(-5, 35), rng.choice([0.0, 0.0, rng.uniform(0, 30)]), float(i % 7 >= 5)
        rows.append((t, p, w, 100 + 3 * t - 2 * p - 15 * w + rng.gauss(0, 5)))
    df = spark.createDataFrame(rows, "t double, p double, w double, y double")
    got = {r["term"]: r for r in T.least_squares(df, "y", [("t", F.col("t")), ("p", F.col("p")),
                                                           ("w", F.col("w"))]).collect()}
    a = np.array(rows)
    x = np.column_stack([np.ones(len(a)), a[:, :3]])
    beta, *_ = np.linalg.lstsq(x, a[:, 3], rcond=None)
    resid = a[:, 3] - x @ beta
    r2 = 1 - resid @ resid / ((a[:, 3] - a[:, 3].mean()) ** 2).sum()
    for term, b in zip(["intercept", "t", "p", "w"], beta):
        assert got[term]["coefficient"] == pytest.approx(b, rel=1e-9)
        assert got[term]["r2"] == pytest.approx(r2) and got[term]["days"] == 200


def test_correlation_null_without_variance(spark):
    df = spark.createDataFrame([(0.0, 5), (0.0, 7), (0.0, 9)], "p double, trips bigint")
    assert T.correlation(df, "p", "trips").first()["correlation"] is None


def test_histogram_matches_numpy(spark):
    rng = random.Random(3)
    values = [rng.uniform(1, 59.9) for _ in range(5000)] + [1.0, 59.9, 75.0]
    df = spark.createDataFrame([(v,) for v in values], "duration_minutes double")
    got = [r["trips"] for r in P.duration_histogram(df, 60.0, 30).orderBy("bin").collect()]
    want, _ = np.histogram([v for v in values if v < 60], bins=30)
    assert got == list(want)
    same = P.duration_histogram(spark.createDataFrame([(5.0,), (5.0,)], "duration_minutes double"), 60.0, 30)
    rows = same.orderBy("bin").collect()
    assert rows[0]["bin_lo"] == 4.5 and rows[-1]["bin_hi"] == 5.5 and sum(r["trips"] for r in rows) == 2


def _skewed(spark, n=60_000):
    rng = random.Random(11)
    keys = ["HOT"] * (n // 3) + [f"S{rng.randint(0, 400)}" for _ in range(n - n // 3)]
    rng.shuffle(keys)
    return spark.createDataFrame([(k, float(i % 997)) for i, k in enumerate(keys)], "k string, v double").repartition(8)


def test_heavy_hitters_error_bound(spark):
    df = _skewed(spark)
    n = df.count()
    exact = {r["k"]: r["count"] for r in df.groupBy("k").count().collect()}
    got = {r["key"]: r["estimate"] for r in X.heavy_hitters(df, "k", 20).collect()}
    assert len(got) == 20
    for key, c in exact.items():
        if c > n / 20:
            assert key in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_approx_quartiles_rank_bound(spark):
    df = _skewed(spark)
    values = sorted(r["v"] for r in df.collect())
    n = len(values)
    r = X.approx_quartiles(df, "v").first()
    assert r["n"] == n
    for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
        target = math.ceil(p * n)
        lo = values.index(q) + 1
        hi = n - values[::-1].index(q)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    df = _skewed(spark).withColumn("g", F.col("v") % 3)
    exact = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.count_distinct("k").alias("n")).collect()}
    got = {r["g"]: r["est"] for r in X.approx_distinct_per_group(df, "g", "k", "est").collect()}
    for g, n in exact.items():
        assert abs(got[g] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("n", [1, 2, 5, 999, 5000])
def test_exact_quantiles_match_numpy(spark, n):
    rng = random.Random(n)
    values = [float(rng.randint(0, 50)) + rng.choice([0.0, 0.25]) for _ in range(n)]
    df = spark.createDataFrame([(v, i % 2) for i, v in enumerate(values)], "x double, g int").repartition(4)
    probs = (0.0, 0.1, 0.25, 0.5, 0.9, 1.0)
    got = T.exact_quantiles(df, "x", probs, ["g"]).collect()
    for r in got:
        part = np.array([v for i, v in enumerate(values) if i % 2 == r["g"]])
        want = np.quantile(part, probs)
        assert [r[f"q{k}"] for k in range(len(probs))] == pytest.approx(list(want))


def test_surrogate_keys_agree_on_both_paths(spark):
    from velostar.operators.keys import surrogate_key

    rng = random.Random(5)
    ids = list({f"{rng.choice('ABCJH')}{rng.randint(0, 9999):04d}.{rng.randint(0, 99)}" for _ in range(3000)})
    df = spark.createDataFrame([(i, len(i)) for i in ids], "station_id string, n int").repartition(7)
    small = sorted(tuple(r) for r in surrogate_key(df, ["station_id"], "sk").collect())
    large = sorted(tuple(r) for r in surrogate_key(df, ["station_id"], "sk", max_single_task_rows=10).collect())
    assert small == large
    assert [r[1] for r in small] == sorted(ids, key=lambda s: s.encode())


def test_approximate_queries_on_real_tables(spark):
    from conftest import data_dir
    from velostar.plans import jobs

    source = data_dir("sf0.01")
    staged = jobs.stage_trips(spark, source)
    n = staged.count()
    exact = {r["start_station_id"]: r["count"] for r in staged.groupBy("start_station_id").count().collect()}
    top = {r["start_station_id"]: r["trips_est"] for r in jobs.approx_busiest_start_stations(spark, source).collect()}
    assert len(top) <= 20
    assert all(s in top for s, c in exact.items() if c > n / 20)
    assert all(abs(est - exact[s]) <= 0.001 * n for s, est in top.items())

    values = sorted(r["duration_minutes"] for r in staged.select("duration_minutes").collect())
    q = jobs.approx_duration_quartiles(spark, source).first()
    assert q["n"] == n
    for p, v in ((0.25, q["q25"]), (0.5, q["q50"]), (0.75, q["q75"])):
        first, last = values.index(v) + 1, n - values[::-1].index(v)
        target = math.ceil(p * n)
        assert first - 0.01 * n <= target <= last + 0.01 * n

    days = staged.groupBy(F.to_date("started_at").alias("d")).agg(F.count_distinct("start_station_id").alias("k"))
    exact_days = {r["d"]: r["k"] for r in days.collect()}
    est = {r["date_key"]: r["stations_est"] for r in jobs.approx_distinct_stations_per_day(spark, source).collect()}
    assert est.keys() == exact_days.keys()
    assert all(abs(est[d] - k) <= max(1, 0.05 * k) for d, k in exact_days.items())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-50, 50).map(lambda v: v / 4)), min_size=1, max_size=300),
)
def test_exact_quantiles_property(spark, rows):
    df = spark.createDataFrame(rows, "g int, x double")
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    for r in T.exact_quantiles(df, "x", probs, ["g"]).collect():
        part = np.array([x for g, x in rows if g == r["g"]])
        assert [r[f"q{k}"] for k in range(len(probs))] == pytest.approx(list(np.quantile(part, probs)))
