"""One query per corpus operator over a folder of tables.

Each takes (spark, tables_dir), runs its operator over all documents and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (
    bpe,
    fingerprints,
    language,
    licenses,
    mixing,
    near_duplicates,
    periodic,
    quality,
    repeats,
    resampling,
    secrets,
    similar_sets,
    toxicity,
)
from courtside.llm.text import documents

TOXIC_FROM = 0.3


def _hash(column: str) -> str:
    return f"sha2({column}, 256)"


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text, and their likeness to an edited copy's and to the next document's.

    The edited copy replaces the last half of the text by the beginning of the next document.
    """
    docs = documents(spark, tables_dir).selectExpr("CAST(doc_id AS LONG) AS doc_id", "coalesce(text, '') AS text")
    hashed = docs.withColumn("lanes", fingerprints.fingerprint("text"))
    paired = fingerprints.with_next(hashed, "doc_id", ["text", "lanes"])
    edited = paired.withColumn("n_chars", F.expr("CAST(length(text) AS LONG)")).withColumn(
        "edited", F.expr("concat(left(text, length(text) - length(text) div 2), left(next_text, length(text) div 2))")
    )
    return edited.withColumn("edited_lanes", fingerprints.fingerprint("edited")).select(
        "doc_id",
        "n_chars",
        F.expr(_hash("edited")).alias("edited_sha256"),
        fingerprints.as_text("lanes").alias("fingerprint"),
        fingerprints.as_text("edited_lanes").alias("edited_fingerprint"),
        fingerprints.likeness("lanes", "edited_lanes").alias("near_edited"),
        fingerprints.likeness("lanes", "next_lanes").alias("near_next"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat passages of 50 words or more of earlier documents, and what is left."""
    kept = repeats.remove_repeats(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.expr(_hash("kept_text")).alias("kept_sha256"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every text, its distance from its language's make-up, and whether it is kept."""
    measured = quality.text_measures(documents(spark, tables_dir).select("doc_id", "text", "lang")).drop("text").checkpoint()
    return quality.judge(measured, quality.language_references(measured)).drop("lang")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, tables_dir))
    return groups.selectExpr("doc_id", "lpad(lower(hex(simhash)), 16, '0') AS fingerprint", "component_id")


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels, by a checksum of doc_id, is held out."""
    docs = documents(spark, tables_dir)
    held_out = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(f"NOT ({held_out})")
    scores = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels))
    return scores.selectExpr("doc_id", f"{held_out} AS held_out", "score", f"CAST(score >= {TOXIC_FROM} AS INT) AS predicted")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.secret_spans(documents(spark, tables_dir))
    shown = "array_join(transform({0}, f -> concat(f.kind, ':', f.start, ':', f.end)), ',')"
    counts = [f"CAST(size(filter(findings, f -> f.kind = '{k}')) AS LONG) AS n_{k}" for k in ("assign", "access", "hex")]
    stated = shown.format("filter(findings, f -> f.kind <> 'entropy')")
    return found.selectExpr("doc_id", *counts, f"{_hash(stated)} AS base_sha256", f"{shown.format('findings')} AS spans")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of every document's token ids and of the text decoded from them.

    The vocabulary is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(documents(spark, tables_dir), path), path)
    return decoded.selectExpr(
        "doc_id",
        "CAST(octet_length(tokens) div 4 AS LONG) AS n_tokens",
        f"{_hash('tokens')} AS ids_sha256",
        f"{_hash('text')} AS decoded_sha256",
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    return mixing.mix(documents(spark, tables_dir)).drop("text_hash")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by a checksum of doc_id, is held out from learning."""
    docs = documents(spark, tables_dir)
    held_out = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
    model = language.fit_languages(docs.where(f"NOT ({held_out})"))
    predicted = language.predict_languages(docs, model)
    return predicted.selectExpr("doc_id", f"{held_out} AS held_out", "lang_pred", "score")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = documents(spark, tables_dir).selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
    sorted_labels = "array_join(array_sort(array_distinct({0})), ',')"
    return licenses.license_scan(docs).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(places) AS LONG) AS n_base",
        "CAST(array_min(places.start) AS LONG) AS first_word",
        "CAST(array_max(places.start) AS LONG) AS last_word",
        f"{sorted_labels.format('places.label')} AS base_labels",
        f"{sorted_labels.format('concat(places.label, matches.label)')} AS labels",
        "CASE WHEN size(places) > 0 THEN 1D ELSE coalesce(array_max(matches.score), 0D) END AS score",
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_sets.similar_groups(documents(spark, tables_dir), shingle_words=4, similarity=85)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    drawn = resampling.draw_like_target(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Passages of each text that repeat the same words: their number, the longest one, and checksums of all and of what is left."""
    longest = "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS place, -r.period AS step)))"
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return periodic.collapse_runs(docs).selectExpr("*", f"{longest} AS longest").selectExpr(
        "doc_id",
        "CAST(size(runs) AS LONG) AS n_runs",
        "-longest.place AS start",
        "longest.length AS length",
        "-longest.step AS period",
        "1000 * longest.length div -longest.step AS exponent_milli",
        f"{_hash(listed)} AS runs_sha256",
        f"{_hash('text')} AS collapsed_sha256",
    )
