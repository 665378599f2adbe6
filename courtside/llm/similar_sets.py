"""Groups of documents whose word n-grams mostly agree: an exact Jaccard join over parity sketches.

A document is the set of its hashed shingles. Two sets with a Jaccard similarity of T % or more differ in at most
``(100 - T) * n // T`` shingles, n being the size of either. A parity sketch cuts the range of hashes into blocks and
keeps the XOR of the hashes in each, so that every differing shingle changes one block at most. Hence:

1. ``sketches``: sets whose sizes allow a link share a size band, and with it a sketch of more blocks than the sets
   may differ in. At least one of the fullest blocks of both is then the same (pigeonhole). ``candidates`` keeps the
   documents that share such a block with another text; most do not.
2. ``shared_blocks``: these get a finer sketch. Each may ignore as many of its most common blocks as it has blocks to
   spare, which leaves little of passages and templates that many documents hold.
3. ``linked``: in each block, all sets are checked against the one with the most in common with others. Then sets that
   are still in different groups are compared where the Hamming distance of their bit sketches, which never exceeds
   the number of differing shingles, allows a link. Checks count the shingles in common.

A group of n similar texts so costs n checks instead of n * n, and no link between two groups is missed. Sets, not
documents, take part from step 2 on, so the number of exact copies does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.text import map_rows

SHINGLE_WORDS = 5
#: Least similarity of two linked documents, in percent.
SIMILARITY = 80
#: Blocks of the finer sketch for each block of the first one.
FINER = 2
#: 64-bit numbers in a bit sketch.
SKETCH_NUMBERS = 8
#: A list of documents or sets, a few numbers each, is broadcast up to this length; longer ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Word hashes remembered by a task before the memory starts anew.
MAX_REMEMBERED = 200_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _ODD[1]
    values = (values ^ (values >> np.uint64(27))) * _ODD[2]
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes | None, shingle_words: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; A-Z are lower-cased. Fewer words are one shingle, none give none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(known) > MAX_REMEMBERED:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    span = min(shingle_words, len(words))
    total = np.full(len(words) - span + 1, span, dtype=np.uint64)
    for at in range(span):
        total = _mixed(total * _ODD[0] + hashes[at : at + len(total)])
    return np.unique(total)


def most_differing(size: int, similarity: int) -> int:
    """Most shingles in which a set of this size and one linked to it can differ."""
    return (100 - similarity) * size // similarity


def size_bands(size: int, similarity: int) -> list[int]:
    """Bands (powers of two) in which a set looks for links: its own, and the next if larger sets there can be similar."""
    band = size.bit_length() - 1
    return [band, band + 1] if 100 * size >= similarity * 2 ** (band + 1) else [band]


def block_keys(shingles: np.ndarray, band: int, similarity: int, finer: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(keys, fullness) of a parity sketch's blocks; equal keys stand for the same shingles in the same block."""
    blocks = finer * (most_differing(2 ** (band + 1), similarity) + 1)
    place = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    held = np.bincount(place.astype(np.int64), minlength=blocks)
    parity = np.zeros(blocks, dtype=np.uint64)
    filled = np.flatnonzero(held)
    parity[filled] = np.bitwise_xor.reduceat(shingles, (np.cumsum(held) - held)[filled])
    return _mixed(_mixed(parity) + (np.arange(blocks, dtype=np.uint64) << np.uint64(8)) + np.uint64(band)), held


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that each shingle flips once: two sketches differ in no more bits than the sets in shingles."""
    bits = np.bincount((shingles & np.uint64(64 * SKETCH_NUMBERS - 1)).astype(np.int64), minlength=64 * SKETCH_NUMBERS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _sized(rows: DataFrame) -> DataFrame:
    """Settle a frame of a few numbers a row, for a broadcast if its count allows one."""
    settled = rows.checkpoint()
    return F.broadcast(settled) if settled.count() <= BROADCAST_ROWS else settled


def _texts(docs: DataFrame) -> DataFrame:
    number = "monotonically_increasing_id() AS row"
    return docs.selectExpr(number, "CAST(doc_id AS LONG) AS doc_id", "xxhash64(text) AS text_hash", "CAST(text AS BINARY) AS text")


def sketches(docs: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Return (row, doc_id, text_hash, n_shingles, set_id, keys): the fullest blocks of each document's sketches."""

    def start():
        known = WordHashes()

        def keys_of(shingles: np.ndarray) -> np.ndarray:
            found = [np.empty(0, dtype=np.uint64)]
            needed = most_differing(len(shingles), similarity) + 1
            for band in size_bands(len(shingles), similarity) if len(shingles) else ():
                keys, held = block_keys(shingles, band, similarity)
                found.append(keys[np.lexsort((keys, -held))[:needed]])
            return np.concatenate(found).view(np.int64)

        def run(batch: pa.RecordBatch) -> dict:
            sets = [shingle_set(text, shingle_words, known) for text in batch.column("text").to_pylist()]
            return {
                **{name: batch.column(name) for name in ("row", "doc_id", "text_hash")},
                "n_shingles": [len(s) for s in sets],
                "set_id": np.array([_mixed(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                "keys": [keys_of(s) for s in sets],
            }

        return run

    columns = "row long, doc_id long, text_hash long, n_shingles long, set_id long, keys array<long>"
    return map_rows(_texts(docs), start, columns)


def _with_equal_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (key, row) in the order of their keys, those whose key the row before or after has too.

    The first and the last row of a task may have such a neighbour in another task, so they stay.
    """
    keys, rows, shared = (np.empty(0, dtype=kind) for kind in (np.int64, np.int64, bool))
    first = True
    for batch in batches:
        keys = np.concatenate((keys, batch.column("key").to_numpy()))
        rows = np.concatenate((rows, batch.column("row").to_numpy()))
        shared = np.concatenate((shared, np.full(batch.num_rows, False)))
        if not len(keys):
            continue
        same = keys[1:] == keys[:-1]
        shared[1:] |= same
        shared[:-1] |= same
        shared[0] |= first
        first = False
        yield pa.RecordBatch.from_arrays([pa.array(rows[:-1][shared[:-1]])], names=["row"])
        keys, rows, shared = keys[-1:], rows[-1:], shared[-1:]
    yield pa.RecordBatch.from_arrays([pa.array(rows)], names=["row"])


def candidates(sketched: DataFrame) -> DataFrame:
    """Return (row) of the documents that share a block with another document, and of a few more.

    Blocks are sorted over all tasks, by which one that many documents hold is split and all rows move only once.
    """
    blocks = sketched.select(F.explode("keys").alias("key"), "row")
    ordered = blocks.repartitionByRange("key", "row").sortWithinPartitions("key")
    return ordered.mapInArrow(_with_equal_neighbour, "row long").distinct()


def fine_sketches(docs: DataFrame, sets: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Return (node, shingles, sketch, bands) for the documents named by ``sets``: whole shingle sets and finer sketches.

    ``bands`` holds (keys, spare) for each size band: the keys of all
    blocks, and how many of them the set can do without.
    """

    def start():
        known = WordHashes()

        def run(batch: pa.RecordBatch) -> dict:
            found = [shingle_set(text, shingle_words, known) for text in batch.column("text").to_pylist()]
            bands = []
            for s in found:
                keys = [block_keys(s, band, similarity, FINER)[0].view(np.int64) for band in size_bands(len(s), similarity)]
                bands.append([{"keys": k, "spare": len(k) - most_differing(len(s), similarity) - 1} for k in keys])
            return {
                "node": batch.column("set_id"),
                "shingles": [s.view(np.int64) for s in found],
                "sketch": [bit_sketch(s) for s in found],
                "bands": bands,
            }

        return run

    document = ["coalesce(doc_id, -1) AS id", "text_hash"]
    texts = _texts(docs).selectExpr(*document, "text").join(sets.selectExpr(*document, "set_id"), ["id", "text_hash"])
    schema = "node long, shingles array<long>, sketch array<long>, bands array<struct<keys: array<long>, spare: int>>"
    return map_rows(texts, start, schema)


def shared_blocks(fine: DataFrame) -> DataFrame:
    """Return (key, node, heat) for the blocks through which a set can find its links; ``heat`` tells how common its blocks are.

    A set leaves out its most common blocks, as many as it can spare: two linked sets still share one of the others.
    """
    bands = fine.select("node", F.posexplode("bands").alias("band", "b"))
    keys = bands.select("node", "band", "b.spare", F.explode("b.keys").alias("key"))
    common = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    of_set = Window.partitionBy("node", "band")
    ranked = keys.join(common, "key").withColumns({
        "rank": F.row_number().over(of_set.orderBy(F.desc("n"), "key")),
        "heat": F.sum("n").over(of_set),
    })
    return ranked.where("rank > spare").select("key", "node", "heat").distinct()


def _outlines(fine: DataFrame) -> DataFrame:
    """(node, n, s0, s1, ...): the size and bit sketch of each set."""
    return fine.selectExpr("node", "size(shingles) AS n", *(f"sketch[{k}] AS s{k}" for k in range(SKETCH_NUMBERS)))


def _may_link(similarity: int) -> str:
    """SQL condition: the outlines a and b allow a link. Linked sets differ in few shingles, and so in few bits."""
    distance = " + ".join(f"bit_count(a.s{k} ^ b.s{k})" for k in range(SKETCH_NUMBERS))
    return f"{100 + similarity} * ({distance}) <= {100 - similarity} * (a.n + b.n)"


def linked(pairs: DataFrame, fine: DataFrame, similarity: int) -> DataFrame:
    """Keep the pairs (a, b) of sets whose similarity is high enough, by the shingles in common."""
    left = fine.selectExpr("node AS a", "shingles AS _a")
    right = fine.selectExpr("node AS b", "shingles AS _b")
    counted = pairs.join(left, "a").join(right, "b").selectExpr("a", "b", "size(_a) + size(_b) AS n", "size(array_intersect(_a, _b)) AS i")
    return counted.where(f"100L * i >= {similarity}L * (n - i)").select("a", "b")


def similar_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each document: the smallest doc_id that links lead to, itself included.

    Documents link when their sets of shingles have a Jaccard similarity of ``similarity`` percent or more. Texts without
    words have no shingles and no links. Rows that repeat a doc_id stay separate; a NULL doc_id links documents but
    names no group.
    """
    sketched = sketches(docs, shingle_words, similarity).checkpoint()
    first = F.min(F.expr("struct(doc_id IS NULL, doc_id, text_hash)")).alias("first")
    sets = sketched.where("n_shingles > 0").groupBy("set_id").agg(first).select("set_id", "first.doc_id", "first.text_hash")
    wanted = _sized(sets.join(sketched.join(candidates(sketched), "row", "left_semi"), "set_id", "left_semi"))
    fine = fine_sketches(docs, wanted, shingle_words, similarity).checkpoint()
    blocks = shared_blocks(fine).checkpoint()
    # Repeated rows of a document give their set more than once until here.
    fine = fine.drop("bands").join(_sized(blocks.select("node").distinct()), "node", "left_semi").dropDuplicates(["node"]).checkpoint()

    centres = blocks.groupBy("key").agg(F.max(F.struct("heat", "node")).alias("top")).select("key", F.col("top.node").alias("b"))
    stars = blocks.join(centres, "key").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    outlines = _outlines(fine)
    a, b = outlines.alias("a"), outlines.alias("b")
    near = stars.join(a, F.expr("a = a.node")).join(b, F.expr(f"b = b.node AND {_may_link(similarity)}"))
    links = linked(near.select(stars.a, stars.b), fine, similarity).checkpoint()
    groups = connected_components(links).checkpoint()
    rest = linked(_pairs_between_groups(blocks, fine, groups, similarity), fine, similarity)

    # What these last links join are groups, so only groups take part in the second search for components.
    of_a, of_b = groups.selectExpr("node AS a", "component AS group_a"), groups.selectExpr("node AS b", "component AS group_b")
    joined = rest.join(of_a, "a", "left").join(of_b, "b", "left").selectExpr("coalesce(group_a, a) AS a", "coalesce(group_b, b) AS b")
    wider = connected_components(joined).selectExpr("node AS part", "component AS wider")
    named = (
        sets.join(groups, sets.set_id == groups.node, "left").selectExpr("set_id", "coalesce(component, set_id) AS part", "doc_id")
        .join(wider, "part", "left").selectExpr("set_id", "coalesce(wider, part) AS part", "doc_id")
    )
    lowest = named.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    by_set = named.select("set_id", "part").join(lowest, "part").select("set_id", "component_id")
    alone = "if(n_shingles = 0, doc_id, component_id) AS component_id"
    return sketched.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id", "left").selectExpr("doc_id", "n_shingles", alone)


def _pairs_between_groups(blocks: DataFrame, fine: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) of sets that share a block, are in different groups, and may be similar by size and bit sketch."""
    placed = blocks.join(groups, "node", "left").selectExpr("key", "node", "coalesce(component, node) AS part")
    mixed = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    open_sets = placed.join(mixed, "key", "left_semi").join(_outlines(fine), "node")
    a, b = open_sets.alias("a"), open_sets.alias("b")
    near = a.join(b, F.expr(f"a.key = b.key AND a.part < b.part AND {_may_link(similarity)}"))
    return near.selectExpr("a.node AS a", "b.node AS b").distinct()
