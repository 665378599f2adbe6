"""Drawing documents that resemble a target corpus: importance resampling over hashed word n-grams.

1. ``hashed_features``: a tokenizers pre-tokeniser, an untrained split by a pattern, returns the words of each lower-cased
   text with their offsets. Each run of 1 to ``longest`` words falls into a bucket by the CRC-32 of its UTF-8 bytes.
2. ``bucket_gains``: a bucket's gain is the logarithm of its share in the target texts over its share in the documents.
3. ``weigh``: a document's weight is the sum of the gains of its features.
4. ``resample``: the weight and a random number that follows from the doc_id give a score; the highest scores are drawn,
   which samples without replacement in proportion to the weights (Gumbel top-k).

Each text is read once: its bucket numbers are kept, packed, for the weighing.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import map_rows

#: A word: everything but ASCII characters other than letters and digits; ASCII letters are lower-cased before.
FEATURE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
SEED = 2024
#: Features and strings remembered by a task before the memory starts anew. Longer strings are not remembered.
MAX_REMEMBERED = 300_000
REMEMBERED_BYTES = 64


class FeatureWords:
    """Splits texts into words with a tokenizers pre-tokeniser.

    A word never crosses white space, so each string between white space is split once and remembered. The new strings of
    a batch are split together, as one text; the words' offsets tell which string they belong to.
    """

    def __init__(self) -> None:
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split

        self.splitter = Split(Regex(FEATURE_WORD), behavior="removed", invert=True)
        self.known: dict[bytes, list[str]] = {}

    def split(self, texts: list[bytes | None]) -> list[list[str]]:
        """The words of each text, with A-Z in lower case; none for NULL."""
        known = self.known
        if len(known) > MAX_REMEMBERED:
            known.clear()
        strings = [(text or b"").lower().split() for text in texts]
        new = sorted(set().union(*strings).difference(known))
        known.update(zip(new, self._words_of([s.decode() for s in new])))
        found = [[word for string in some for word in known[string]] for some in strings]
        for string in new:
            if len(string) > REMEMBERED_BYTES:
                del known[string]
        return found

    def _words_of(self, strings: list[str]) -> list[list[str]]:
        words = self.splitter.pre_tokenize_str("\n".join(strings))
        ends = np.cumsum([len(s) + 1 for s in strings])
        owners = np.searchsorted(ends, [start for _, (start, _) in words], side="right")
        found: list[list[str]] = [[] for _ in strings]
        for owner, (word, _) in zip(owners.tolist(), words):
            found[owner].append(word)
        return found


class BucketNumbers(dict):
    """The bucket of each feature, remembered."""

    def __init__(self, buckets: int) -> None:
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        value = self[feature] = zlib.crc32(feature.encode()) % self.buckets
        return value


def hashed_features(texts: DataFrame, key: str, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Return (<key>, n_words, features): the bucket of each feature of each whole text, as packed 32-bit numbers.

    Features are all runs of 1 to ``longest`` consecutive words, joined by one space, repeats included. A NULL text has none.
    """

    def start():
        splitter, number = FeatureWords(), BucketNumbers(buckets)

        def features(words: list[str]) -> bytes:
            found = [number[word] for word in words]
            for length in range(2, longest + 1):
                found += [number[" ".join(words[k : k + length])] for k in range(len(words) - length + 1)]
            return np.array(found, dtype="<u4").tobytes()

        def run(batch: pa.RecordBatch) -> dict:
            if len(number) > MAX_REMEMBERED:
                number.clear()
            words = splitter.split(batch.column("text").to_pylist())
            return {key: batch.column(key), "n_words": [len(w) for w in words], "features": [features(w) for w in words]}

        return run

    return map_rows(texts.selectExpr(f"CAST({key} AS LONG) AS {key}", "CAST(text AS BINARY) AS text"), start, f"{key} long, n_words long, features binary")


def bucket_counts(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket; tasks send at most one row for each bucket."""

    def run(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("features"):
                total += np.bincount(np.frombuffer(packed.as_buffer(), dtype="<u4"), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in featured.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over its share in the source, rounded down.

    Each bucket counts one feature more than it holds, so that none has a share of zero.
    """
    n, t_all, s_all = len(source), int(target.sum()), int(source.sum())
    shares = [float((t + 1) * (s_all + n)) / float((s + 1) * (t_all + n)) for t, s in zip(target.tolist(), source.tolist())]
    return np.array([math.floor(1000 * math.log(share)) for share in shares], dtype=np.int64)


def weigh(featured: DataFrame, gains: np.ndarray) -> DataFrame:
    """Return (doc_id, n_words, n_features, weight): the sum of the gains of each document's features."""
    shared = featured.sparkSession.sparkContext.broadcast(gains)

    def start():
        def run(batch: pa.RecordBatch) -> dict:
            found = [np.frombuffer(packed.as_buffer(), dtype="<u4") for packed in batch.column("features")]
            return {
                "doc_id": batch.column("doc_id"),
                "n_words": batch.column("n_words"),
                "n_features": [len(f) for f in found],
                "weight": [int(shared.value[f].sum()) for f in found],
            }

        return run

    return map_rows(featured, start, "doc_id long, n_words long, n_features long, weight long")


def _ranked(scored: DataFrame) -> DataFrame:
    """Add ``rank``, 1 for the highest score; ties go to the smaller doc_id.

    Rows are dealt out by ranges of the order, and each range starts after the rows of those before it.
    """
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    dealt = scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    counts = dealt.groupBy("part").agg(F.count("*").alias("n"))
    before = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # one row for each part
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return dealt.withColumn("place", place).join(F.broadcast(before), "part").selectExpr("*", "before + place AS rank").drop("part", "place", "before")


def resample(weighed: DataFrame, percent: int = 10, least_words: int = 20, seed: int = SEED) -> DataFrame:
    """Return (doc_id, n_features, weight, score, rank): ``percent`` % of the documents with enough words are drawn.

    ``rank`` orders the drawn documents and is NULL for the others. The draw depends on the seed and doc_ids only. Rows without
    a doc_id draw the same number; rows that repeat one do so too.
    """
    uniform = f"(CAST(conv(left(sha2(concat('{seed}:', coalesce(CAST(doc_id AS STRING), '')), 256), 8), 16, 10) AS DOUBLE) + 0.5D) / 4294967296D"
    scored = weighed.withColumn("score", F.expr(f"weight + CAST(floor(-1000 * ln(-ln({uniform}))) AS LONG)"))
    enough = F.col("n_words") >= least_words
    ranked = _ranked(scored.where(enough))
    drawn = ranked.count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank).unionByName(scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def draw_like_target(docs: DataFrame, target: DataFrame, longest: int = 1, percent: int = 10, least_words: int = 20, seed: int = SEED) -> DataFrame:
    """Draw the documents that resemble the texts of ``target`` (item_id, text): see ``resample`` for the columns."""
    featured = hashed_features(docs, "doc_id", longest).checkpoint()
    gains = bucket_gains(bucket_counts(hashed_features(target, "item_id", longest)), bucket_counts(featured))
    return resample(weigh(featured, gains).checkpoint(), percent, least_words, seed)
