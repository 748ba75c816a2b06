"""Removal of lines that a site repeats on many of its pages.

For every host, the pages that contain a line are counted and divided by all
pages of the host.  Lines above a share of ``RATIO`` are boilerplate: menus,
notices, footers.  Exact copies of a page count as one page, so that a page
published many times doesn't turn its own text into boilerplate.

Lines are compared by a 64-bit hash.  A host has few lines above the share (at most
its mean number of lines per page divided by the share), so they travel to its
pages as one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import free_name, stored

#: Share of a host's pages from which a line is boilerplate.
RATIO = 0.01
#: Pages that must contain a line at least, for a share to mean anything.
MIN_PAGES = 5
#: A page that would lose more than this share of its text is a copy of others
#: rather than a page with boilerplate, and stays whole.
MAX_LOSS = 0.8


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """Hash of a line without the blanks around it; null for a blank line."""
    plain = F.trim(line)
    return F.when(plain != "", F.xxhash64(plain))


def boilerplate_lines(pages: DataFrame, host_column: str, text_column: str, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Hosts with boilerplate and the hashes of these lines: ``host``, ``boilerplate``."""
    text = F.col(text_column).cast("string")
    pages = pages.where(text.isNotNull()).select(
        F.col(host_column).alias("host"), F.xxhash64(text).alias("page"), F.array_distinct(F.transform(_lines(text), _key)).alias("lines")
    )
    totals = pages.groupBy("host").agg(F.countDistinct("page").alias("total"))
    lines = pages.select("host", "page", F.explode("lines").alias("line")).where("line is not null").distinct()
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    same_host = counts["host"].eqNullSafe(totals["host"])
    return (
        counts.join(totals, same_host).where(F.col("n") > F.lit(ratio) * F.col("total"))
        .groupBy(counts["host"]).agg(F.collect_set("line").alias("boilerplate"))
    )


def drop_boilerplate(
    pages: DataFrame,
    host_column: str = "source",
    text_column: str = "text",
    ratio: float = RATIO,
    min_pages: int = MIN_PAGES,
    max_loss: float = MAX_LOSS,
) -> DataFrame:
    """Remove boilerplate lines from every page.

    Returns the columns of ``pages``, with the text changed, and ``dropped_lines``, the
    number of lines removed; an existing column of that name is replaced.  No
    page goes.  Pages without a host are judged together; null and empty texts
    stay as they are.
    """
    names = [c for c in pages.columns if c != "dropped_lines"]
    found = stored(boilerplate_lines(pages, host_column, text_column, ratio, min_pages), "boilerplate")
    site = free_name(pages, "site")
    joined = pages.select(*names).join(
        found.select(F.struct("host", "boilerplate").alias(site)), F.col(host_column).eqNullSafe(F.col(f"{site}.host")), "left"
    )
    text = F.col(text_column).cast("string")
    kept = F.filter(_lines(text), lambda line: ~F.coalesce(F.array_contains(f"{site}.boilerplate", _key(line)), F.lit(False)))
    cut = F.struct(F.array_join(kept, "\n").alias("text"), (F.size(_lines(text)) - F.size(kept)).alias("dropped"))
    trimmed = joined.withColumn(site, F.when(F.col(site).isNotNull(), cut))
    enough = F.length(f"{site}.text") >= (1 - max_loss) * F.length(text)
    changed = (F.col(f"{site}.dropped") > 0) & enough
    return (
        trimmed.withColumn("dropped_lines", F.when(changed, F.col(f"{site}.dropped")).otherwise(0))
        .withColumn(text_column, F.when(changed, F.col(f"{site}.text")).otherwise(text))
        .select(*names, "dropped_lines")
    )
