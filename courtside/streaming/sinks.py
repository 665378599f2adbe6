"""Idempotent micro-batch sinks for update-mode aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's rows under its id, replacing an earlier attempt."""
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def latest_per_key(spark: SparkSession, path: str, key: list[str], values: list[str]) -> DataFrame:
    """Current value of every key: the row from the latest batch that updated it.

    Update-mode batches carry full aggregate values, so the latest one is
    the answer; older versions are ignored.
    """
    rows = spark.read.parquet(path)
    latest = F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v")
    return rows.groupBy(*key).agg(latest).select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])
