"""Incremental report loading as a restartable stream.

Report files land as parquet rows (one row per file, content whole). Each
micro-batch loads its nightly files into the box-score table (new line keys
only), replaces the season snapshots of feeds with a new cumulative file,
and, when an advanced stats table is kept, recomputes every game date the
batch's lines touch. All three are idempotent, so a batch replayed after a
failure changes nothing, and the table after the last batch equals a batch
load of everything landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators.tables import AppendOnlyTable
from courtside.plans import ingest
from courtside.sources import reports as rp

c = F.col


@dataclass
class IncrementalPaths:
    landing: str
    checkpoint: str
    rejects: str
    unmatched: str
    snapshots: str
    advanced: str | None = None


def report_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(schemas.REPORT_FILES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def load_batch(batch: DataFrame, batch_id: int, roster: DataFrame, box: AppendOnlyTable,
               paths: IncrementalPaths) -> None:
    """Apply one micro-batch of landed report files.

    The reports are spread over all tasks first: however few files they landed in, no task parses a whole batch.
    """
    files = batch.repartition("file_id").checkpoint()
    tag = f"batch_id={batch_id}"
    nightly = files.filter(c("report_kind") == rp.NIGHTLY)
    if nightly.limit(1).count():
        load = ingest.ingest_nightly(
            nightly, roster, box,
            ingest.NightlyOutputs(
                rejects=f"{paths.rejects}/{tag}", unmatched=f"{paths.unmatched}/{tag}"
            ),
        )
        if paths.advanced is not None:
            # Every date the batch's good lines touch, new or already stored,
            # so a replayed batch still refreshes its dates.
            ingest.write_advanced_stats(ingest.rows_of_same_dates(box.read(), load.lines), paths.advanced)
    cumulative = files.filter(c("report_kind") == rp.CUMULATIVE)
    if cumulative.limit(1).count():
        ingest.ingest_cumulative(
            cumulative, roster,
            ingest.SnapshotOutputs(
                snapshots=paths.snapshots,
                rejects=f"{paths.rejects}/cumulative-{tag}",
                unmatched=f"{paths.unmatched}/cumulative-{tag}",
            ),
        )


def run_incremental_load(spark: SparkSession, roster: DataFrame, box: AppendOnlyTable,
                         paths: IncrementalPaths, files_per_batch: int = 4) -> None:
    """Load every landed report file not yet processed, then stop.

    Progress lives in ``paths.checkpoint``; rerunning after a stop resumes
    with the first unprocessed file.
    """
    query = (
        report_stream(spark, paths.landing, files_per_batch)
        .writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda batch, batch_id: load_batch(batch, batch_id, roster, box, paths))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
