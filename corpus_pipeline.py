"""From raw documents to token ids: filter, deduplicate, redact, mix, encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last return the columns that
they are given. ``run`` writes each stage's result as Parquet and reads it again for the next stage.

Rows are told apart by doc_id and text, so rows without a doc_id, and different texts under one doc_id, are
documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import bpe, mixing, near_duplicates, quality, secrets
from courtside.llm.text import documents
from courtside.operators.lines import first_per_key
from courtside.workspace import new_run_dir

SHINGLE_WORDS = 3


#: Tells rows apart; rows without a doc_id get the lowest number.
ROW_KEY = ("coalesce(CAST(doc_id AS LONG), -9223372036854775808) AS id", "{text_hash} AS text_hash")


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows as one column, whatever their columns are called, beside their key."""
    return docs.select(*(F.expr(k.format(text_hash="xxhash64(text)")) for k in ROW_KEY), F.struct("*").alias("row"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    words = quality.common_words(docs)
    references = quality.language_references(quality.text_histograms(docs, words))
    measured = quality.text_measures(docs.select("text", "lang", F.struct("*").alias("row")), words)
    # Spark would split a plain condition, and count each text once more to filter before the join.
    return quality.judge(measured, references).where("coalesce(kept, false)").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates; of repeated rows, one stays."""
    groups = near_duplicates.near_duplicate_groups(docs, SHINGLE_WORDS)
    # Only groups without any doc_id lack a name; their texts share a fingerprint.
    name = F.expr("struct(component_id, if(component_id IS NULL, simhash, 0L))")
    first = F.min(F.expr("struct(doc_id IS NULL, doc_id, text_hash)")).alias("first")
    staying = groups.groupBy(name.alias("name")).agg(first).select("first.*")
    staying = staying.selectExpr(*(k.format(text_hash="text_hash") for k in ROW_KEY))
    kept = _keyed(docs).join(staying, ["id", "text_hash"], "left_semi")
    return first_per_key(kept, ["id", "text_hash"], ["row.lang", "row.source"]).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights.

    A document stays as often as the mix takes its words, rounded to whole documents.
    """
    mixed = mixing.mix(docs).where("size > 0").selectExpr(*(k.format(text_hash="text_hash") for k in ROW_KEY), "taken", "size")
    times = mixed.groupBy("id", "text_hash").agg(F.expr("CAST(round(sum(taken) / sum(size)) AS INT) AS times"))
    kept = _keyed(docs).join(times.where("times > 0"), ["id", "text_hash"])
    return kept.select("row", F.expr("explode(sequence(1, times))")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document: (doc_id, n_tokens, tokens), packed as 32-bit numbers.

    The vocabulary is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    encoded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.selectExpr("doc_id", "CAST(octet_length(tokens) div 4 AS LONG) AS n_tokens", "tokens")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("secret scans", hide_secrets),
    ("source mix", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    folder = new_run_dir(spark, "corpus")
    docs = documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
