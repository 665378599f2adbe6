"""Language identification with a string kernel.

Two texts are alike by the character n-grams that both contain (a blended-spectrum presence kernel: n from
1 to 4, each n-gram counted once, divided by the root of both counts). Long texts are read in blocks, and
their likeness is the mean over the blocks. The kernel is approximated from
landmark texts (Nystroem), and one kernel ridge regression for each language separates it from the rest.
The presence kernel is a dot product, so the landmarks' coefficients fold into one column of n-gram weights
for each language, and a batch of texts is scored by one product of matrices.

The model is fitted on at most ``TEXTS_A_LANGUAGE`` texts of each language; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import broadcast_up_to, map_rows, slices

TEXTS_A_LANGUAGE = 300
#: The list of picked texts is broadcast up to this many rows, about 50 MB.
BROADCAST_ROWS = 1_000_000
#: Landmark texts of all languages together.
LANDMARKS = 200
#: Tasks that sum up the sample; each sends its sums to the driver.
SUMMING_TASKS = 16
RIDGE = 1e-3
#: n-grams are hashed to this many columns.
COLUMNS = 1 << 14
NGRAM_SIZES = (1, 2, 3, 4)
UNDETERMINED = "und"
#: Texts are read in even blocks of at most this size, as a long text as a whole holds nearly every n-gram.
BLOCK_BYTES = 4000
#: Texts in one matrix.
TEXTS_AT_ONCE = 128

@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the weight of each n-gram column for each of them."""

    languages: list[str]
    weights: np.ndarray


def presence(texts: list[str]) -> np.ndarray:
    """One row for each text: the mean over its blocks of 1 / sqrt(n) in the columns of a block's n n-grams.

    The n-grams are those of the UTF-8 bytes in lower case. The blocks cover the whole text.
    """
    found = np.zeros((len(texts), COLUMNS), dtype=np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
        blocks = -(-len(data) // BLOCK_BYTES)
        for k in range(blocks):
            some = data[len(data) * k // blocks : len(data) * (k + 1) // blocks + max(NGRAM_SIZES) - 1].astype(np.uint32)
            code = np.zeros(len(some), dtype=np.uint32)
            present = np.zeros(COLUMNS, dtype=bool)
            for n in NGRAM_SIZES:
                if n > len(some):
                    break
                code = code[: len(some) - n + 1] * np.uint32(257) + some[n - 1 :] + np.uint32(n)
                present[(code * np.uint32(2654435761)) >> np.uint32(18)] = True
            found[row] += present * np.float32(1 / (blocks * np.sqrt(np.count_nonzero(present))))
    return found


def _matrix_sums(sample: DataFrame, marks: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray], int]:
    """Sums over the sample's texts of their likeness to the landmarks: products of all pairs, and plain sums by language.

    Each task returns one row for the products and one for each language, whatever the number of its texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, sums, texts = np.zeros((len(marks), len(marks))), {}, 0
        for batch in batches:
            for part in slices(batch):
                langs, column = part.column("lang").to_pylist(), part.column("text").to_pylist()
                for at in range(0, len(column), TEXTS_AT_ONCE):
                    likeness = presence(column[at : at + TEXTS_AT_ONCE]).astype(np.float64) @ marks.T
                    products += likeness.T @ likeness
                    texts += len(likeness)
                    for lang, row in zip(langs[at:], likeness):
                        sums[lang] = sums.get(lang, 0) + row
        columns = [[None, *sums], [texts] * (len(sums) + 1), [products.tobytes(), *(s.tobytes() for s in sums.values())]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.binary()))], ["lang", "texts", "sums"])

    products, by_language, texts = np.zeros((len(marks), len(marks))), {}, 0
    for row in sample.repartition(SUMMING_TASKS, "doc_id").mapInArrow(run, "lang string, texts long, sums binary").toLocalIterator():
        sums = np.frombuffer(row.sums)
        if row.lang is None:
            products += sums.reshape(products.shape)
            texts += row.texts
        else:
            by_language[row.lang] = by_language.get(row.lang, 0) + sums
    return products, by_language, texts


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit on documents (doc_id, text, lang); rows without text or language are left out.

    Every language is learned. Its texts are picked by a hash of doc_id; the first ones of all languages in turn are
    the landmarks. The driver holds the landmarks, and 64 KB of weights for each language.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", "text")
    order = Window.partitionBy("lang").orderBy(F.expr("xxhash64(doc_id)"), "doc_id")
    picked = known.select("lang", "doc_id", F.row_number().over(order).alias("place")).where(f"place <= {TEXTS_A_LANGUAGE}")
    sample = known.join(broadcast_up_to(BROADCAST_ROWS, picked.checkpoint()), ["doc_id", "lang"]).checkpoint()
    first = sample.orderBy("place", "lang", "text").limit(LANDMARKS)

    def start():
        return lambda batch: {"columns": [r.tobytes() for r in presence(batch.column("text").to_pylist()).astype(np.float16)]}

    rows = map_rows(first.select("text"), start, "columns binary").collect()
    if not rows:
        return LanguageModel([UNDETERMINED], np.zeros((COLUMNS, 1), dtype=np.float32))
    marks = np.stack([np.frombuffer(r.columns, dtype=np.float16) for r in rows]).astype(np.float64)
    products, sums, texts = _matrix_sums(sample, marks)
    languages = sorted(sums)
    # A text's target is 1 for its own language and -1 for all others.
    target = 2 * np.stack([sums[lang] for lang in languages], axis=1) - sum(sums.values())[:, None]
    ridge = products + RIDGE * texts * (marks @ marks.T) + 1e-8 * texts * np.eye(len(marks))
    return LanguageModel(languages, (marks.T @ np.linalg.solve(ridge, target)).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score).

    ``score`` is the softmax of the regressions' outputs. A text that is NULL or has no letter is ``und``
    with score 0. Equal outputs go to the first language in order.
    """
    languages = np.array([*model.languages, UNDETERMINED], dtype=object)

    def start():
        def run(batch: pa.RecordBatch) -> dict:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            parts = [presence(texts[at : at + TEXTS_AT_ONCE]) @ model.weights for at in range(0, len(texts), TEXTS_AT_ONCE)]
            outputs = np.exp(4 * np.concatenate(parts).astype(np.float64))
            best = outputs.argmax(axis=1)
            score = outputs.max(axis=1) / outputs.sum(axis=1)
            blank = np.array([not any(map(str.isalpha, t)) for t in texts])
            return {
                "doc_id": batch.column("doc_id"),
                "lang_pred": languages[np.where(blank, len(languages) - 1, best)].tolist(),
                "score": np.where(blank, 0.0, score),
            }

        return run

    schema = "doc_id long, lang_pred string, score double"
    return map_rows(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text"), start, schema)
