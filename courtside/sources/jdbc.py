"""Relational tables over JDBC: batched writes and partitioned parallel reads.

A table written here is read back split into ``num_partitions`` ranges of
a numeric column, one query per range, so no single task or connection
carries the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BATCH_SIZE = 10_000


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = DEFAULT_BATCH_SIZE, mode: str = "append") -> None:
    """Write ``df`` with batched inserts, one connection per task."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .options(**(properties or {}))
        .mode(mode)
        .save()
    )


def read_table(spark: SparkSession, url: str, table: str, partition_column: str,
               num_partitions: int, properties: dict | None = None,
               custom_schema: str | None = None) -> DataFrame:
    """Read ``table`` in parallel over ranges of ``partition_column``.

    The bounds come from one ``MIN``/``MAX`` query; the ranges only split the
    work, every row is read exactly once.
    """
    opts = {"url": url, **(properties or {})}
    bounds = (
        spark.read.format("jdbc").options(**opts)
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
        .load()
        .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
        .first()
    )
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", table)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    if bounds is None or bounds[0] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", bounds[0])
        .option("upperBound", bounds[1] + 1)
        .option("numPartitions", num_partitions)
        .load()
    )
