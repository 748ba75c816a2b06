"""Fixed-memory aggregates for very large inputs.

* quartiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary per
  partition, merged); with accuracy 10,000 the rank error is at most n/10,000
  and every answer is a value present in the data;
* distinct counts: HyperLogLog++ (``approx_count_distinct``) with 1% relative
  standard deviation;
* heavy hitters: Spark's ``approx_top_k`` (a frequent-items sketch per task, merged).
  With 10,000 tracked keys an estimate is off by less than N / 1,000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quartiles(df: DataFrame, value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quartiles of ``value`` (values present in the data)."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    r = df.filter(F.col(value).isNotNull()).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    return r.select("n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def approx_distinct_per_group(df: DataFrame, group: str | F.Column, value: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` per group, HyperLogLog++ with relative error ``rsd``."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(name))


def heavy_hitters(df: DataFrame, key: str, k: int, tracked: int = 10_000) -> DataFrame:
    """Up to ``k`` keys with the largest estimated counts, in one pass over ``df``."""
    top = F.expr(f"approx_top_k(key, {int(k)}, {int(tracked)})")
    keys = df.select(F.col(key).cast("string").alias("key")).filter(F.col("key").isNotNull())
    return keys.agg(top.alias("top")).select(F.inline("top")).select(F.col("item").alias("key"), F.col("count").alias("estimate"))
