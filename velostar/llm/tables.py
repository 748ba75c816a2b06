"""Reading source tables and cutting lineage with written intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from velostar.session import checkpoint_root


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    What is built on the result no longer depends on the steps before it, so a
    lost executor costs the rereading of its files only.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/velostar-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
