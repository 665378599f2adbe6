"""Mixing sources to target weights with a low-discrepancy schedule.

The words of each source are laid out in a shuffled order and cut into equal blocks. A schedule of slots
maps the points of the golden-ratio sequence through the cumulative weights of the sources, so that every
stretch of the schedule, not only the whole, holds the sources in the wanted shares. The n-th slot of a
source takes its n-th block, starting over after the last one. All of it is Spark SQL, and the result
depends on nothing but the documents.

No step holds a whole source in one task: running totals are taken within 4,096 hash ranges of each source,
and then over the ranges. Rows without a source are a source of their own. Documents without words take
part with size 0 and are never taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import WORD

#: Weights of the sources in code point order, repeating.
WEIGHTS = (1, 2, 3)
#: No source is taken more often than this.
MAX_REPEATS = 3
BLOCK_WORDS = 512
#: A small source is cut into this many blocks all the same, which keeps its share exact to about 1 / MIN_BLOCKS.
MIN_BLOCKS = 256
RANGES = 4096
SLOTS_A_CHUNK = 65536
#: Cells of the grid on which a schedule point finds its source.
GRID = 4096
GOLDEN_RATIO = (5**0.5 - 1) / 2

_SOURCE = "coalesce(concat('=', source), '')"


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return (row, doc_id, text_hash, source_key, size): the words of each whole text, counted, and a number for each row."""
    pattern = WORD.replace("\\", "\\\\")
    size = f"CAST(coalesce(regexp_count(text, '{pattern}'), 0) AS LONG) AS size"
    names = ("monotonically_increasing_id() AS row", "CAST(doc_id AS LONG) AS doc_id", "xxhash64(text) AS text_hash")
    return docs.selectExpr(*names, f"{_SOURCE} AS source_key", size)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Return source_key, source_size, target, blocks and slots (slots to take) for each source.

    Targets share the total size by weight. A source stops at MAX_REPEATS times its size; in the order of
    size by weight, each source is held against the level that those before it leave for the rest.
    """
    ordered = Window.orderBy(F.expr("source_key = ''"), "source_key")  # one row for each source
    level = Window.orderBy("_reach", "source_key")
    everywhere = Window.partitionBy()
    weights = ", ".join(map(str, WEIGHTS))
    return (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_place", F.row_number().over(ordered))
        .withColumn("_weight", F.expr(f"array({weights})[(_place - 1) % {len(WEIGHTS)}]"))
        .withColumn("_cap", F.expr(f"{MAX_REPEATS} * source_size"))
        .withColumn("_reach", F.expr("_cap / _weight"))
        .withColumn("_total", F.sum("source_size").over(everywhere))
        .withColumn("_left", F.col("_total") - F.sum("_cap").over(level) + F.col("_cap"))
        .withColumn("_rest", F.sum("_weight").over(everywhere) - F.sum("_weight").over(level) + F.col("_weight"))
        .withColumn("_full", F.expr("_weight * _left >= _cap * _rest"))
        .withColumn("_open_words", F.col("_total") - F.sum(F.expr("if(_full, _cap, 0)")).over(everywhere))
        .withColumn("_open_weight", F.sum(F.expr("if(_full, 0, _weight)")).over(everywhere))
        .withColumn("target", F.expr("CAST(if(_full, _cap, _weight * _open_words / _open_weight) AS DOUBLE)"))
        .withColumn(
            "blocks", F.expr(f"least(source_size, greatest({MIN_BLOCKS}, CAST(ceil(source_size / {BLOCK_WORDS}) AS LONG)))")
        )
        .withColumn("slots", F.expr("if(source_size = 0, 0D, target * blocks / source_size)"))
        .select("source_key", "source_size", "target", "blocks", "slots")
    )


def schedule(targets: DataFrame) -> DataFrame:
    """Return (slot, source_key, block, epoch): which block of which source each slot takes.

    The ranks of a source's slots are counted within chunks of the schedule and then over the chunks.
    """
    spark = targets.sparkSession
    slots = targets.agg(F.sum("slots")).first()[0] or 0.0
    shares = targets.where("slots > 0").withColumn("_high", F.sum("slots").over(Window.orderBy("source_key")) / slots)
    shares = shares.withColumn("_low", F.col("_high") - F.col("slots") / slots).withColumn(
        "cell", F.expr(f"explode(sequence(CAST(floor(_low * {GRID}) AS LONG), CAST(floor(_high * {GRID}) AS LONG)))")
    )
    points = spark.range(round(slots)).selectExpr("id AS slot", f"pmod((id + 0.5D) * {GOLDEN_RATIO!r}D, 1D) AS point")
    points = points.withColumn("cell", F.expr(f"CAST(floor(point * {GRID}) AS LONG)"))
    placed = points.join(shares, "cell").where("point >= _low AND point < _high")
    placed = placed.selectExpr("slot", "source_key", "blocks", f"slot div {SLOTS_A_CHUNK} AS chunk")
    counts = placed.groupBy("source_key", "chunk").agg(F.count("*").alias("n"))
    before = counts.withColumn(
        "before", F.sum("n").over(Window.partitionBy("source_key").orderBy("chunk")) - F.col("n")
    ).drop("n")
    rank = F.row_number().over(Window.partitionBy("source_key", "chunk").orderBy("slot")) - 1
    ranked = placed.withColumn("_rank", rank).join(before, ["source_key", "chunk"])
    ranked = ranked.withColumn("_rank", F.expr("_rank + before")).where(f"_rank < {MAX_REPEATS} * blocks")
    return ranked.selectExpr("slot", "source_key", "_rank % blocks AS block", "_rank div blocks AS epoch")


def source_blocks(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return (row, source_key, block, words): how many words of each document lie in each block."""
    mixed = sizes.where("size > 0").withColumn("_hash", F.expr(f"xxhash64(doc_id, {seed})"))
    mixed = mixed.withColumn("_range", F.expr(f"pmod(_hash, {RANGES})"))
    totals = mixed.groupBy("source_key", "_range").agg(F.sum("size").alias("n"))
    offset = F.sum("n").over(Window.partitionBy("source_key").orderBy("_range")) - F.col("n")
    totals = totals.withColumn("offset", offset).drop("n")
    within = Window.partitionBy("source_key", "_range").orderBy("_hash", "doc_id", "size", "row")
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (
        mixed.withColumn("_end", F.sum("size").over(within))
        .join(totals, ["source_key", "_range"])
        .join(targets.select("source_key", "source_size", "blocks"), "source_key")
        .selectExpr("row", "source_key", "blocks", "source_size", "offset + _end - size AS first", "offset + _end AS last")
    )
    # Block b holds the words from ceil(b * source_size / blocks) up to the next block's first.
    pieces = spans.selectExpr(
        "*", "explode(sequence(first * blocks div source_size, (last - 1) * blocks div source_size)) AS block"
    )
    ceiling = "(({0}) * source_size + blocks - 1) div blocks"
    start, end = ceiling.format("block"), ceiling.format("block + 1")
    return pieces.selectExpr("row", "source_key", "block", f"least(last, {end}) - greatest(first, {start}) AS words")


def mix(docs: DataFrame) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, text_hash) for each document.

    ``taken`` counts the words that the schedule takes from the document, repeats included; it never
    exceeds MAX_REPEATS times its size. Rows that share a doc_id, or have none, are documents of their own.
    """
    sizes = document_sizes(docs).checkpoint()  # which also settles the row numbers
    targets = source_targets(sizes).checkpoint()
    uses = schedule(targets).groupBy("source_key", "block").agg(F.count("*").alias("uses"))
    taken = (
        source_blocks(sizes, targets)
        .join(uses, ["source_key", "block"])
        .groupBy("row")
        .agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    )
    return (
        sizes.join(targets, "source_key")
        .join(taken, "row", "left")
        .selectExpr("doc_id", "size", "source_size", "target", "coalesce(taken, 0L) AS taken", "text_hash")
    )
