"""Descriptive statistics, correlation and least-squares fits.

Quantiles use linear interpolation between the sorted values at position
``p * (n - 1)``, computed exactly without gathering a group's values in one
task (``exact_quantiles``): values are counted per whole-number bucket, which
tells the buckets that hold the wanted positions, and only the distinct values
of these few buckets are then counted one by one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.operators.analytics import DAILY_TRIPS_RAIN_SQL
from velostar.operators.cleaning import PREPARED_TRIPS_SQL, STAGED_TRIPS_SQL

STAT_COLUMNS = ("count", "mean", "stddev", "min", "q25", "q50", "q75", "max")


QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: tuple[float, ...] = QUARTILES,
    by: list[str] | None = None,
    extra: list[Column] | None = None,
    buckets_per_unit: int = 1,
    interpolate: bool = True,
) -> DataFrame:
    """Exact interpolated quantiles ``q0, q1, ...`` of ``value`` per group.

    Without ``interpolate``, a quantile is the value at the position's lower rank (for
    0.5, the lower median).  ``buckets_per_unit`` suits the buckets to values that lie
    close together.  Nulls are ignored.  ``extra`` aggregates over ``_v`` (the value as a
    double).  Rows are only ever counted, with partial counts in every task, so
    neither a group with most of the rows nor many equal values meet in one task.
    """
    keys = list(by or [])
    group = keys or ["_g"]
    base = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    if not keys:
        base = base.withColumn("_g", F.lit(0))
    # NaN sorts last.
    bucket = F.when(F.isnan("_v"), F.lit((1 << 63) - 1)).otherwise(F.floor(F.col("_v") * buckets_per_unit))
    base = base.withColumn("_bucket", bucket)
    n = F.col("_n")
    positions = [F.lit(p) * (n - 1) for p in probs]
    lower = [F.floor(pos).cast("bigint") for pos in positions]
    upper = [F.least(rank + 1, n - 1) for rank in lower]

    def holds(rank: Column) -> Column:
        return (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_size"))

    def start(*within: str, order: str) -> Column:
        before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_size").over(before), F.lit(0))

    buckets = base.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size")).withColumns(
        {"_start": start(*group, order="_bucket"), "_n": F.sum("_size").over(Window.partitionBy(*group))}
    )
    wanted = buckets.filter(reduce(or_, map(holds, lower + upper))).select(*group, "_bucket", F.col("_start").alias("_first"), "_n")
    # At most two buckets per group and quantile, so they can always be broadcast.
    inside = (
        base.join(F.broadcast(wanted), [*group, "_bucket"])
        .groupBy(*group, "_bucket", "_first", "_n", "_v").agg(F.count(F.lit(1)).alias("_size"))
        .withColumn("_start", F.col("_first") + start(*group, "_bucket", order="_v"))
    )
    picks = []
    for k, (low, high) in enumerate(zip(lower, upper)):
        picks += [F.max(F.when(holds(low), F.col("_v"))).alias(f"_low{k}"), F.max(F.when(holds(high), F.col("_v"))).alias(f"_high{k}")]
    picked = inside.groupBy(*group, "_n").agg(*picks)
    between = [
        (F.col(f"_low{k}") + (F.col(f"_high{k}") - F.col(f"_low{k}")) * (pos - rank) if interpolate else F.col(f"_low{k}")).alias(f"q{k}")
        for k, (pos, rank) in enumerate(zip(positions, lower))
    ]
    quantiles = picked.select(*group, *between)
    if not extra:
        return quantiles.select(*keys, *[f"q{k}" for k in range(len(probs))])
    return base.groupBy(*group).agg(*extra).join(quantiles, group).drop("_g")


def with_every_group(stats: DataFrame, by: str, names: list[str]) -> DataFrame:
    """The statistics with a row for every name: count 0 and nulls where there were no values."""
    every = stats.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias(by))
    return every.join(stats, by, "left").select(*stats.columns).fillna(0, ["count"])


def describe(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min, quartiles and max of ``value`` per group."""
    by = list(by or [])
    v = F.col(value).cast("double")
    extra = [
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("stddev"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    ]
    q = exact_quantiles(df.withColumn(value, v), value, QUARTILES, by, extra=extra)
    return q.select(
        *by, "count", "mean",
        # stddev_samp gives null (or NaN) for a single value; report null.
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
    )


def describe_columns(df: DataFrame, columns: list[str], label: str = "measure") -> DataFrame:
    """The statistics of several columns, one row per column (one pass via explode)."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias(label), F.col(c).cast("double").alias("v")) for c in columns])).alias("x")
    ).select(f"x.{label}", "x.v")
    return describe(long, "v", [label])


def round_stats(df: DataFrame, digits: int = 2) -> DataFrame:
    """Round every statistic but the count to ``digits`` decimals."""
    return df.select(*[
        F.round(c, digits).alias(c) if c in STAT_COLUMNS and c != "count" else F.col(c) for c in df.columns
    ])


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson coefficient over rows with both values; null for < 2 pairs or a zero variance."""
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    # Built from covariance and variances: the ``corr`` aggregate raises on a
    # zero variance when ANSI mode is on, instead of giving null.
    agg = pairs.agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.covar_pop(xc, yc).alias("cxy"), F.var_pop(xc).alias("vx"), F.var_pop(yc).alias("vy"),
    )
    ok = (F.col("days") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))
    return agg.select("days", F.when(ok, r).alias("correlation"))


def least_squares(df: DataFrame, y: str, terms: list[tuple[str, Column]]) -> DataFrame:
    """Ordinary least squares ``y ~ 1 + terms`` from sufficient statistics.

    One distributed aggregation computes the cross products X'X, X'y and y'y
    (a few dozen numbers whatever the row count); the small system is then
    solved on the driver.  Returns (term, coefficient, r2, days).
    """
    spark = df.sparkSession
    names = ["intercept"] + [n for n, _ in terms]
    cols = [F.lit(1.0)] + [c.cast("double") for _, c in terms]
    yc = F.col(y).cast("double")
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(yc * yc).alias("yy")]
    aggs += [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(cols[i] * yc).alias(f"xy_{i}") for i in range(k)]
    r = df.agg(*aggs).first()
    n = int(r["n"])
    schema = "term string, coefficient double, r2 double, days bigint"
    if n == 0:
        return spark.createDataFrame([(t, None, None, 0) for t in names], schema)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
    xty = np.array([r[f"xy_{i}"] for i in range(k)])
    if np.linalg.matrix_rank(xtx) < k:
        return spark.createDataFrame([(t, None, None, n) for t in names], schema)
    beta = np.linalg.solve(xtx, xty)
    ybar = xty[0] / n
    # Residuals in a second pass: exact sums of squares, no cancellation.
    fitted = sum((F.lit(float(b)) * c for b, c in zip(beta, cols)), F.lit(0.0))
    fit = df.agg(
        F.sum(F.pow(yc - fitted, 2)).alias("sse"), F.sum(F.pow(yc - F.lit(float(ybar)), 2)).alias("sst")
    ).first()
    sse, sst = fit["sse"], fit["sst"]
    r2 = float(1 - sse / sst) if sst and sst > 0 else None
    return spark.createDataFrame([(t, float(b), r2, n) for t, b in zip(names, beta)], schema)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

_STATS_SQL = (
    "count(x)::BIGINT AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev, "
    "min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, "
    "quantile_cont(x, 0.75) AS q75, max(x) AS max"
)

# Duration statistics before and after cleaning.
DESCRIBE_DURATION_SQL = f"""
SELECT 'before' AS stage, {_STATS_SQL}
FROM (SELECT duration_minutes AS x FROM ({PREPARED_TRIPS_SQL}) WHERE duration_minutes IS NOT NULL)
UNION ALL
SELECT 'after', {_STATS_SQL} FROM (SELECT duration_minutes AS x FROM ({STAGED_TRIPS_SQL}))
"""

# Duration statistics per rider type.
DURATION_STATS_BY_RIDER_TYPE_SQL = f"""
SELECT member_casual, {_STATS_SQL}
FROM (SELECT member_casual, duration_minutes AS x FROM ({STAGED_TRIPS_SQL}) WHERE member_casual IS NOT NULL)
GROUP BY member_casual
"""

# Pearson correlation of daily rainfall and trips in 2023.
RAIN_TRIPS_CORRELATION_SQL = f"""
SELECT count(*)::BIGINT AS days,
       CASE WHEN count(*) >= 2 AND var_pop(precipitation_mm) > 0 AND var_pop(trips) > 0
            THEN corr(precipitation_mm, trips) END AS correlation
FROM ({DAILY_TRIPS_RAIN_SQL}) WHERE precipitation_mm IS NOT NULL
"""
