"""Near duplicates by SimHash fingerprints, however many copies a text has.

1. ``simhash``: a 64-bit fingerprint of the word shingles of each text.
2. ``crowded``: each fingerprint maps to the bit counts of its sixteen 4-bit segments, a point on a grid.
   The Manhattan distance of two points never exceeds the number of differing bits, so fingerprints
   within two bits lie within distance 2. Two points do so exactly when some grid point lies within
   distance 1 of both: a range join becomes an equality join on the points around each fingerprint.
   Two differing bits leave one of three parts of the fingerprint as it is, so the bits of a part join the
   grid point in the key. Else chance neighbours would grow faster than the documents.
3. ``links``: the exact check of what is left. Two fingerprints differ in at most two bits exactly when
   some 64-bit value differs from each in at most one. All fingerprints around such a value are linked to
   the smallest of them, so a group of n costs n links instead of n * n pairs, and no pair is missed.
4. ``near_duplicate_groups``: connected components of the links.

Equal fingerprints are one node from step 2 on, so the number of exact copies does not matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.text import map_rows

SHINGLE_WORDS = 3
HASH_SEED = 42
SEGMENT_BITS = 4
#: First bit of each part of a fingerprint, and the end; two differing bits touch two parts at most.
PARTS = (0, 20, 40, 64)
#: Shingle hashes unpacked into bits at once.
HASHES_AT_ONCE = 50_000


def simhash_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's lower-cased word shingles, repeats included; 0 without words.

    Only A-Z are lower-cased. A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], HASH_SEED) for s, e in zip(starts.tolist(), ends[span:].tolist())]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        some = np.array(hashes[at : at + HASHES_AT_ONCE], dtype="<u8")
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return (doc_id, text_hash, simhash): a plain hash of the text, and the fingerprint as a signed 64-bit number."""

    def start():
        def run(batch: pa.RecordBatch) -> dict:
            found = [simhash_of(text, shingle_words) for text in batch.column("text").to_pylist()]
            prints = np.array(found, dtype=np.uint64).view(np.int64)
            return {"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "simhash": prints}

        return run

    texts = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text", "xxhash64(text) AS text_hash")
    return map_rows(texts, start, "doc_id long, text_hash long, simhash long")


def crowded(nodes: DataFrame) -> DataFrame:
    """Keep the rows (simhash, node) that have another one within Manhattan distance 2 on the grid, with one part equal."""
    segments = range(0, 64, SEGMENT_BITS)
    counts = [f"bit_count(shiftrightunsigned(simhash, {at}) & {2**SEGMENT_BITS - 1})" for at in segments]
    point = " + ".join(f"shiftleft(CAST({count} AS LONG), {at})" for count, at in zip(counts, segments))
    keys = []
    for low, high in zip(PARTS, PARTS[1:]):
        same = f"shiftrightunsigned(shiftleft(simhash, {64 - high}), {64 - high + low}), {low}"
        # The segments of an equal part have equal counts, so only the others step aside.
        steps = [f"{sign} shiftleft(1L, {at})" for at in segments if not low <= at < high for sign in "+-"]
        keys += [f"xxhash64(point {step}, {same})" for step in ("", *steps)]
    cells = nodes.selectExpr("simhash", "node", f"{point} AS point").selectExpr(
        "simhash", "node", f"explode(array({', '.join(keys)})) AS cell"
    )
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    return cells.join(shared, "cell", "left_semi").select("simhash", "node").distinct()


def links(nodes: DataFrame) -> DataFrame:
    """Return links (a, b) between nodes whose fingerprints differ in at most two bits.

    Not every such pair is listed, but every such pair is connected through pairs that are.
    """
    flips = ", ".join(f"simhash ^ shiftleft(1L, {bit})" for bit in range(64))
    middles = nodes.selectExpr("node", f"explode(array(simhash, {flips})) AS middle")
    lowest = middles.groupBy("middle").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return middles.join(lowest, "middle").where("node <> b").selectExpr("node AS a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return (doc_id, text_hash, simhash, component_id): documents connected through links of at most two bits.

    component_id is the smallest doc_id of the group. Texts without words have fingerprint 0 and form a
    group like others. Repeated doc_ids stay as separate rows; a NULL doc_id groups but never names a group.
    """
    hashed = simhash(docs, shingle_words).checkpoint()
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes now, many rows in the next step
    nodes = hashed.groupBy("simhash").agg(F.min("doc_id").alias("node")).repartition(tasks, "simhash").checkpoint()
    groups = connected_components(links(crowded(nodes.where("node IS NOT NULL"))))
    named = nodes.join(groups, "node", "left").selectExpr("simhash", "coalesce(component, node) AS component_id")
    return hashed.join(named, "simhash").select("doc_id", "text_hash", "simhash", "component_id")
