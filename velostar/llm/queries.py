"""The operations of this package applied to whole source tables.

Each function takes a session and the folder of the source tables and returns one
row per document, page, piece or match; the operations themselves return more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    boilerplate, decontamination, fill_in_middle, language_model, manifest, near_duplicates, packing, sharding, token_counts,
    top_k_search, toxicity, url_filter,
)
from .tables import source_table

#: Forty equal shards, eight to a region.
FLEET = sharding.regular_fleet(regions=5, racks=2, shards=4)

URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def id_remainder(divisor: int) -> Column:
    """Stable remainder that splits documents into folds; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and its number there, and where it goes if the fleet grows by one shard."""
    text = F.coalesce("text", F.lit(""))
    docs = source_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    grown = sharding.place(docs, sharding.with_new_region(FLEET, 40)).withColumnRenamed("shard", "grown_shard")
    placed = sharding.place(grown, FLEET).withColumn("law", F.lit("key"))
    return sharding.numbered(placed.select("doc_id", "size", "text_crc32", "law", "shard", "grown_shard"), "shard")


def clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats on many pages."""
    return boilerplate.drop_boilerplate(source_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near duplicates, by shingles of two words."""
    groups = near_duplicates.duplicate_groups(source_table(spark, source_dir, "documents"), shingle_words=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log probability; a tenth of the documents is held out of training."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.coalesce(id_remainder(10) == 0, F.lit(False)))
    model = language_model.train(docs.where(~F.col("held_out")))
    scores = language_model.score(docs, model, keep=["doc_id", "held_out"])
    return scores.withColumn("train_tokens", F.lit(model.totals.tokens).cast("bigint"))


def toxicity_lexicon(spark: SparkSession, source_dir: str, docs: DataFrame) -> toxicity.Lexicon:
    """The lexicon learned from two thirds of the labels; the others are for measuring it."""
    labels = source_table(spark, source_dir, "labels").where(id_remainder(3) != 1)
    return toxicity.learn_lexicon(docs, labels)


#: Toxicity from which a document counts as toxic.
TOXIC = 0.7


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity and the verdict."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_lexicon(spark, source_dir, docs), keep=["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(id_remainder(3) == 1, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 2048."""
    pieces = packing.pack_examples(source_table(spark, source_dir, "documents"), "doc_id", "text", cut=True)
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset",
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in how many."""
    docs, items = (source_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.find_contamination(docs, items, keep=["doc_id"])
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address may be crawled, and the rule that decides."""
    judged = url_filter.judge_urls(source_table(spark, source_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches, among all vectors, of every twentieth vector."""
    def whole(x: Column) -> Column:
        finite = ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
        return F.when(finite, F.floor(x.cast("double") * 64))

    vectors = source_table(spark, source_dir, "embeddings").select("vec_id", F.transform("embedding", whole).alias("vector"))
    best = top_k_search.nearest(vectors, F.col("vec_id") % 20 == 0, 20)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def middles_to_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document cut into three and rearranged, with digests of the result and of the text put back together."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text")
    rearranged = fill_in_middle.fill_in_middle(docs, keep=["doc_id"])
    return rearranged.select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"),
    )


#: Tokens of the longest document that one training sequence takes.
TOKEN_LIMIT = 512


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a sequence."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    counted = token_counts.count_tokens(sized, keep=["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def verified_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether a copy with some changed lengths still agrees with it."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = source_table(spark, source_dir, "documents").select(*columns)
    changed = F.when(id_remainder(7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    copy = manifest.digest(*[changed if c == "n_chars" else F.col(c) for c in columns])
    built = manifest.build_manifest(docs.withColumn("copy", copy), columns, "lang", "doc_id", keep=["doc_id", "copy"])
    folded = built.withColumn("folded_root", manifest.fold("copy", "proof"))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings("proof"), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
