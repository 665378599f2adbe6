"""Order-independent document fingerprints that add up: a homomorphic multiset hash.

A text is a multiset of paragraphs. Each paragraph hashes to a wide vector of small numbers, and the
fingerprint is the sum of these vectors, modulo 2**14 in every lane, with the number of paragraphs. Hence:

* the same paragraphs in any order give the same fingerprint;
* adding or removing a paragraph adds or subtracts its vector, without reading the rest of the text
  (``combine``);
* the difference of two fingerprints is the hash of what the texts do not share, so the angle between
  two fingerprints estimates how much they share (``likeness``).

The hash is not meant to withstand somebody who looks for collisions on purpose.
All of it is Spark SQL. Blank paragraphs do not count, so a NULL or empty text has none.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A paragraph ends at a line break or, within a long line, after a full sentence.
PARAGRAPH_END = r"\n|(?<=[.!?]) "
#: Lanes of a fingerprint; the error of a likeness is about 1 / sqrt(LANES). A 64-bit number holds four.
LANES = 128
#: The 4 bits that a paragraph adds to each lane of a number, and the 14 bits that a lane keeps. The bits
#: between the lanes take the carry and are cleared.
ADDED = 0x000F_000F_000F_000F
KEPT = 0x3FFF_3FFF_3FFF_3FFF
CARRY = 0x4000_4000_4000_4000


def fingerprint(text: str) -> Column:
    """Fingerprint of a text column: an array of LANES / 4 numbers of four lanes, then the paragraph count."""
    hashes = ", ".join(f"xxhash64(p, {seed})" for seed in range(LANES // 16))
    sums = ", ".join(
        f"aggregate(hs, 0L, (t, h) -> (t + (shiftrightunsigned(h[{seed}], {shift}) & {ADDED}L)) & {KEPT}L)"
        for seed in range(LANES // 16)
        for shift in (0, 4, 8, 12)
    )
    paragraphs = "filter(split(coalesce({0}, ''), '{1}'), p -> trim(p) <> '')".format(text, PARAGRAPH_END.replace("\\", "\\\\"))
    # The outer transform binds the hashes to a name, so that they are computed once.
    return F.expr(f"transform(array(transform({paragraphs}, p -> array({hashes}))), hs -> array({sums}, CAST(size(hs) AS LONG)))[0]")


def combine(left: str, right: str, sign: int = 1) -> Column:
    """Fingerprint of two multisets put together (sign 1), or of the left one without the right (sign -1)."""
    lanes = f"(a + b) & {KEPT}L" if sign > 0 else f"(a + {CARRY}L - b) & {KEPT}L"
    return F.expr(f"zip_with({left}, {right}, (a, b) -> {lanes})")


def as_text(vector: str) -> Column:
    """A fingerprint as hexadecimal digits, sixteen for each number."""
    return F.expr(f"array_join(transform({vector}, v -> lpad(lower(hex(v)), 16, '0')), '')")


def _lanes(vector: str) -> str:
    """SQL text: the lanes as an array of doubles around 0; a paragraph adds 7.5 to a lane on average."""
    lane = "shiftright(v, {0}) & 16383"
    centred = ", ".join(f"pmod(2 * ({lane.format(s)}) - 15 * n + 16384, 32768) - 16384D" for s in (0, 16, 32, 48))
    return f"transform(array({vector}), x -> transform(array(x[{LANES // 4}]), n -> flatten(transform(slice(x, 1, {LANES // 4}), v -> array({centred}))))[0])[0]"


def likeness(left: str, right: str) -> Column:
    """Cosine of two fingerprints, from 0 (nothing shared) to 1 (the same paragraphs)."""
    dot = "aggregate(zip_with({0}, {1}, (a, b) -> a * b), 0D, (s, v) -> s + v)"
    cosine = f"coalesce(try_divide({dot.format('x.a', 'x.b')}, sqrt({dot.format('x.a', 'x.a')} * {dot.format('x.b', 'x.b')})), 0D)"
    return F.expr(f"""CASE WHEN {left} = {right} THEN 1D ELSE greatest(0D, least(1D,
        transform(array(struct({_lanes(left)} AS a, {_lanes(right)} AS b)), x -> {cosine})[0])) END""")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the column's value in the row with the next higher key; the last row gets the first's.

    Rows are cut into key ranges of about equal row counts, several for each shuffle partition, so no task
    sees the whole order. The first row of each range also goes to the range before it. NULL keys come
    first; rows that share a key follow each other in any fixed order of the given columns. Columns that have
    the new names already give way.
    """
    docs = docs.drop(*(f"next_{c}" for c in columns))
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))))
    keyed = keyed.withColumn("_place", F.col("_key").cast("double"))
    cuts = keyed.stat.approxQuantile("_place", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        ranged = Bucketizer(splits=splits, inputCol="_place", outputCol="_range").transform(keyed)
    else:
        ranged = keyed.withColumn("_range", F.lit(0.0))
    by_range = Window.orderBy("_range")  # one row for each range
    everywhere = Window.partitionBy()
    heads = (
        ranged.groupBy("_range")
        .agg(F.min("_key").alias("_key"))
        .select("_key", F.coalesce(F.lag("_range").over(by_range), F.max("_range").over(everywhere)).alias("_before"))
    )
    copies = F.expr("""explode(CASE WHEN _before IS NULL THEN array(struct(_range AS _in, false AS _copy))
        ELSE array(struct(_range AS _in, false AS _copy), struct(_before AS _in, true AS _copy)) END)""")
    placed = ranged.join(F.broadcast(heads), "_key", "left").select("*", copies.alias("_at"))
    order = Window.partitionBy("_at._in").orderBy("_at._copy", "_key", *columns)
    following = placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return following.where("NOT _at._copy").select(*docs.columns, *(f"next_{c}" for c in columns))
