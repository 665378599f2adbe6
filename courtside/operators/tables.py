"""Keyed table maintenance on parquet: append-if-new, update-by-key, replace.

Parquet has no UPDATE or MERGE, so each operation is a write that Spark's
commit protocol makes atomic per job:

* ``insert_ignore`` appends only rows whose key the table lacks; existing
  rows are never rewritten and a rerun appends nothing.
* ``update_by_key`` rewrites only the partitions that hold updated keys,
  through a staging copy, then swaps them in with a dynamic partition
  overwrite.
* ``replace_partitions`` overwrites exactly the partitions present in the
  new data (season snapshots, recomputed dates).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from courtside.operators.lines import first_per_key


@dataclass
class AppendOnlyTable:
    """A table made of read-only base files plus parts this library appends.

    The base (for example a table another system loads) is never written;
    appended rows go to ``appended``. Readers see the union.
    """

    spark: SparkSession
    schema: object
    appended: str
    base: str | None = None

    def read(self) -> DataFrame:
        parts = []
        if self.base is not None:
            parts.append(self.spark.read.schema(self.schema).parquet(self.base))
        try:
            appended = self.spark.read.schema(self.schema).parquet(self.appended)
            appended.inputFiles()
            parts.append(appended)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame) -> None:
        names = [f.name for f in self.schema.fields]
        rows.select(*[F.col(n).cast(self.schema[n].dataType) for n in names]).write.mode(
            "append"
        ).parquet(self.appended)


def new_keys_only(batch: DataFrame, existing: DataFrame, key: list[str], order: list) -> DataFrame:
    """The first batch row (by ``order``) of each key that ``existing`` lacks."""
    firsts = first_per_key(batch, key, order)
    return firsts.join(existing.select(*key), key, "left_anti")


def insert_ignore(table: AppendOnlyTable, batch: DataFrame, key: list, order: list) -> int:
    """Append the batch's new keys (first row per key by ``order``); return rows appended.

    ``key`` holds aliased key expressions evaluated on both sides. The new
    rows are checkpointed first, so the count and the write see the same
    rows and the anti-join is never re-evaluated after the append.
    """
    keyed_batch = batch.select("*", *key)
    key_names = keyed_batch.columns[len(batch.columns):]
    existing = table.read().select(*key)
    new = new_keys_only(keyed_batch, existing, key_names, order).drop(*key_names).checkpoint()
    n = new.count()
    if n:
        table.append(new)
    return n


def replace_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``rows``; others stay untouched.

    The rebalance hint clusters rows by the partition columns, so each output
    partition is written by one or a few tasks instead of every task leaving
    a small file in every partition; adaptive execution splits a partition
    value that is too large and merges small ones.
    """
    _overwrite_partitions(rows.hint("rebalance", *partition_by), path, partition_by)


def _overwrite_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite the partitions present in ``rows``, written as the rows are spread over tasks."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def update_by_key(
    spark: SparkSession,
    path: str,
    schema,
    updates: DataFrame,
    key: list,
    columns: list[str],
    partition_by: list[str],
    staging: str,
    order: list | None = None,
) -> int:
    """Overwrite ``columns`` of rows whose key has an update; never insert.

    ``key`` holds aliased key expressions evaluated on both sides. Where a
    key has several updates, the first by ``order`` applies. Only
    partitions holding an updated key are read, rewritten to ``staging`` and
    then swapped in. Returns the number of rows updated.
    """
    base = spark.read.schema(schema).parquet(path)
    target = base.select("*", *key)
    key_names = target.columns[len(base.columns):]
    keyed_updates = updates.select("*", *key)
    if order is not None:
        keyed_updates = first_per_key(keyed_updates, key_names, order)
    key = key_names
    upd = keyed_updates.select(*key, *[F.col(c).alias(f"_u_{c}") for c in columns]).withColumn(
        "_u_hit", F.lit(True)
    ).checkpoint()  # read twice below
    touched = target.join(upd.select(*key), key, "left_semi").select(*partition_by).distinct()
    # A list of partitions is short, like the table's list of folders; the rows beside it need no shuffle.
    affected = target.join(F.broadcast(touched), partition_by, "left_semi")
    merged = affected.join(upd, key, "left").select(
        *[
            F.when(F.col("_u_hit"), F.col(f"_u_{f.name}")).otherwise(F.col(f.name)).alias(f.name)
            if f.name in columns else F.col(f.name)
            for f in schema.fields
        ],
        F.coalesce(F.col("_u_hit"), F.lit(False)).alias("_u_hit"),
    )
    (
        merged.hint("rebalance", *partition_by)
        .write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
    )
    # A declared schema also reads a staging copy without any row.
    staged = spark.read.schema(StructType([*schema.fields, StructField("_u_hit", BooleanType())])).parquet(staging)
    n = staged.filter(F.col("_u_hit")).count()
    # The staging copy is already clustered by partition, so its rows need no further shuffle.
    _overwrite_partitions(staged.select(*[f.name for f in schema.fields]), path, partition_by)
    return n
