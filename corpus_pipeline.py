"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the
folder of the source tables.  ``run`` writes every stage's result and reads it back,
so a lost executor never costs more than the current stage.  All stages but the
last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm import boilerplate, decontamination, near_duplicates, packing, toxicity
from velostar.llm.queries import TOXIC, toxicity_lexicon
from velostar.llm.tables import source_table, stored


def _recounted(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the lexicon rejects."""
    lexicon = toxicity_lexicon(spark, source_dir, docs)
    return toxicity.score_toxicity(docs, lexicon).where(F.col("toxicity") < TOXIC).drop("toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut out lines that a source repeats on many pages; every document stays."""
    return _recounted(boilerplate.drop_boilerplate(docs).drop("dropped_lines"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut out passages of benchmark items, and documents that are mostly such."""
    return _recounted(decontamination.remove_contamination(docs, source_table(spark, source_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return packing.pack_examples(docs, "doc_id", "text", cut=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = source_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
