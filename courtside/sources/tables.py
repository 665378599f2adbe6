"""Read the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as parquet under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def csv_mapped_import(
    spark: SparkSession,
    csv_path: str,
    mapping: dict[str, str],
    target_schema,
) -> DataFrame:
    """Load a headed CSV file under a ``{target: source}`` column mapping.

    Source columns are read as text (no inference), renamed to their targets
    and cast to the target types; values are not trimmed or case-folded.
    The caller appends the result to the target table.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(csv_path)
    types = {f.name: f.dataType for f in target_schema.fields}
    return raw.select(
        *[F.col(f"`{src}`").cast(types[dst]).alias(dst) for dst, src in mapping.items()]
    )
