"""Words, document tables and batch helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: Text bytes handed to a batch function at once, which bounds the memory a task needs beside its longest text.
BATCH_BYTES = 4_000_000


def let(name: str, value: str, body: str) -> str:
    """SQL text: ``body`` with ``name`` standing for ``value``, which is computed once for each row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def quoted(pattern: str) -> str:
    """A regular expression as an SQL string literal."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def broadcast_up_to(rows: int, frame: DataFrame) -> DataFrame:
    """Mark a stored frame for broadcast if it has at most so many rows; else Spark picks the join."""
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``BATCH_BYTES``; a longer row stays whole."""
    start, size = 0, 0
    sizes = [0] * batch.num_rows
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            lengths = pc.binary_length(column).fill_null(0).to_pylist()
            sizes = [a + b for a, b in zip(sizes, lengths)]
    for row, row_size in enumerate(sizes):
        if size and size + row_size > BATCH_BYTES:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += row_size
    if start < batch.num_rows:
        yield batch.slice(start)


def map_rows(
    frame: DataFrame, function: Callable[[], Callable[[pa.RecordBatch], dict[str, object]]], schema: str
) -> DataFrame:
    """Map a frame through Arrow batches of bounded size.

    ``function`` runs once per task and returns the batch function, so that a task loads what it
    needs once. The batch function returns one list or array for each column of ``schema``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = function()
        for batch in batches:
            for part in slices(batch):
                columns = apply(part)
                arrays = [pa.array(columns[field.name], field.type) for field in arrow_schema]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return frame.mapInArrow(run, schema)
