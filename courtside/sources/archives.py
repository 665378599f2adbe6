"""Report archives: text files too large for one task, split into their numbered pages.

Spark cuts a file into blocks and reads each in a task of its own. A page separator may be cut in two, so the file is
read line by line, and the newlines between two lines with text tell how many pages end there. A small table with a
row for each block says how many lines and pages come before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.sources.reports import PAGE_SEPARATOR, page_phase

c = F.col

#: Newlines that end a page.
BREAK = len(PAGE_SEPARATOR)
BLOCK = ["feed", "block"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines with their number ``at`` within their block and ``last_at``, the number of the last one before with text."""
    raw = spark.read.schema("value string, feed string").option("lineSep", "\n").text(path)
    lines = raw.select("feed", "value", c("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"))
    order = Window.partitionBy(*BLOCK).orderBy("id")
    numbered = lines.withColumn("at", F.row_number().over(order) - 1).withColumn("text_at", F.when(c("value") != "", c("at")))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return numbered.withColumn("last_at", F.last("text_at", ignorenulls=True).over(earlier))


def _blocks(lines: DataFrame) -> DataFrame:
    """For each block, the newlines before its first text and the number of pages that end before the block."""
    blocks = lines.groupBy(*BLOCK).agg(
        F.count("*").alias("n_lines"), F.min("text_at").alias("first_text"), F.max("text_at").alias("last_text"),
        F.expr(f"coalesce(sum((text_at - last_at) div {BREAK}), 0)").alias("breaks"),
    )
    earlier = Window.partitionBy("feed").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.withColumn("lines_before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)))
        .withColumn("text_before", F.coalesce(F.max(c("lines_before") + c("last_text")).over(earlier), F.lit(0)))
        .withColumn("first_gap", c("lines_before") + c("first_text") - c("text_before"))
        .withColumn("all_breaks", F.expr(f"breaks + coalesce(first_gap div {BREAK}, 0)"))
        .withColumn("pages_before", F.coalesce(F.sum("all_breaks").over(earlier), F.lit(0)))
        .select(*BLOCK, "first_gap", "pages_before")
    )


def archive_pages(spark: SparkSession, path: str) -> DataFrame:
    """(feed, page_no, phase, page) of the archives under ``path``, which has a folder ``feed=...`` with one file for each feed.

    A page ends at every four newlines, from the start of the file on; blank pages count but are left out. Newlines at
    the very end of a file belong to no page.
    """
    lines = _lines(spark, path)
    texts = lines.filter(c("text_at").isNotNull()).join(_blocks(lines).checkpoint(), BLOCK)
    counted = texts.withColumn("gap", F.coalesce(c("text_at") - c("last_at"), c("first_gap"))).withColumn("breaks", F.expr(f"gap div {BREAK}"))
    within = Window.partitionBy(*BLOCK).orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    paged = counted.withColumn("page_no", c("pages_before") + F.sum("breaks").over(within))
    newlines = f"repeat('\\n', CAST(if(breaks > 0, gap % {BREAK}, gap) AS INT))"
    pages = paged.groupBy("feed", "page_no").agg(F.sort_array(F.collect_list(F.expr(f"struct(block, at, {newlines} || value AS text)"))).alias("parts"))
    return (
        pages.select("feed", "page_no", F.array_join("parts.text", "").alias("page"))
        .filter(c("page").rlike(r"\S"))
        .select("feed", "page_no", page_phase("page").alias("phase"), "page")
    )
