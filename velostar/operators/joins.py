"""Joins against dimension-sized tables.

A side is broadcast only after its row count has been measured and found
below a bound; above the bound the join is left to Spark's shuffle joins (with
adaptive execution able to switch strategy at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task.  A dimension row here is a key and
# a few short columns, so 2M rows stay well under a hundred megabytes.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    Counting a written dimension reads Parquet footers only, so the check is
    cheap; it must not be applied to large lazy plans.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
