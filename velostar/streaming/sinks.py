"""Exactly-once batch commits for ``foreachBatch`` sinks.

Each micro-batch is written to a fresh folder and then committed by an
atomically written marker named after the batch id.  A batch replayed after a
restart finds its marker and is skipped; a batch that stopped before its
marker left only an uncommitted folder, which readers never see.  Together
with the query's checkpoint this makes every batch count exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.session import list_names, read_text, write_text_atomic

_COMMITS = "_commits"


def _marker(batch_id: int) -> str:
    return f"{batch_id:020d}"


def commit_batch(df: DataFrame, table_root: str, batch_id: int) -> None:
    """Write one micro-batch and commit it, unless that batch id is already committed."""
    spark = df.sparkSession
    marker = f"{table_root}/{_COMMITS}/{_marker(batch_id)}"
    if read_text(spark, marker) is not None:
        return
    folder = f"{table_root}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(folder)
    write_text_atomic(spark, marker, folder)


def committing_writer(table_root: str):
    """A ``foreachBatch`` function that commits each batch under ``table_root``."""

    def write(df: DataFrame, batch_id: int) -> None:
        commit_batch(df, table_root, batch_id)

    return write


def read_committed(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """All committed batches (with their ``batch_id``)."""
    folders = []
    for name in sorted(list_names(spark, f"{table_root}/{_COMMITS}")):
        if name.startswith("."):
            continue
        folders.append(read_text(spark, f"{table_root}/{_COMMITS}/{name}"))
    full_schema = f"{schema}, batch_id bigint"
    if not folders:
        return spark.createDataFrame([], full_schema)
    return spark.read.schema(full_schema).parquet(*folders)
