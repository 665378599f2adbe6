"""The request log as a stream: hourly counts, read as validity per route or usage per key.

The log is read as a stream of parquet files and counted by key. The key
registry joins the counts when they are read, so the log itself never
shuffles for it. Windows are clock hours of requested_at; a watermark of
``lateness`` keeps late rows counting in their own hour while windows older
than that close and leave state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators.registry import with_validity
from courtside.streaming.sinks import latest_per_key, write_batch

c = F.col

DEFAULT_LATENESS = "6 hours"
WINDOW = "1 hour"
FILES_PER_BATCH = 1000


@dataclass
class StreamPaths:
    source: str
    checkpoint: str
    sink: str


def request_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The request log as a stream, files taken oldest first."""
    return (
        spark.readStream.schema(schemas.API_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _event_time(df: DataFrame, lateness: str) -> DataFrame:
    # Watermarks need TIMESTAMP. The log's wall clock is read as UTC, whatever the session's time zone,
    # so that windows are clock hours and no hour is skipped or repeated.
    seconds = "unix_date(CAST(requested_at AS DATE)) * 86400L + hour(requested_at) * 3600 + minute(requested_at) * 60"
    event = F.expr(f"timestamp_seconds({seconds} + second(requested_at))")
    return df.withColumn("_event", event).withWatermark("_event", lateness)


def _clock_hour(window: str) -> Column:
    """The start of a window as the wall clock showed it."""
    start = f"unix_seconds({window}.start)"
    day = f"CAST(date_from_unix_date(CAST({start} div 86400 AS INT)) AS TIMESTAMP_NTZ)"
    return F.expr(f"{day} + make_dt_interval(0, CAST({start} % 86400 div 3600 AS INT))")


def hourly_request_counts(requests: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Request counts per (clock hour, route, key as sent).

    Counts combine before they shuffle, so a client that sends much of the log costs one row a task.
    """
    return (
        _event_time(requests, lateness)
        .groupBy(F.window("_event", WINDOW).alias("w"), "route", "api_key")
        .agg(F.count(F.lit(1)).alias("n_requests"))
        .select(_clock_hour("w").alias("hour"), "route", "api_key", "n_requests")
    )


def run_request_counts(spark: SparkSession, paths: StreamPaths, lateness: str = DEFAULT_LATENESS,
                       files_per_batch: int = FILES_PER_BATCH) -> None:
    """Count every landed request file not yet processed, then stop."""
    counts = hourly_request_counts(request_stream(spark, paths.source, files_per_batch), lateness)
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda rows, batch_id: write_batch(rows, paths.sink, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _validated_counts(spark: SparkSession, sink: str, keys: DataFrame) -> DataFrame:
    return with_validity(latest_per_key(spark, sink, ["hour", "route", "api_key"], ["n_requests"]), keys)


def validity_counts_table(spark: SparkSession, sink: str, keys: DataFrame) -> DataFrame:
    """Valid and invalid request counts per (clock hour, route)."""
    return _validated_counts(spark, sink, keys).groupBy("hour", "route").agg(
        F.sum(F.when(c("valid"), c("n_requests")).otherwise(0)).alias("n_valid"),
        F.sum(F.when(c("valid"), 0).otherwise(c("n_requests"))).alias("n_invalid"),
    )


def key_usage_table(spark: SparkSession, sink: str, keys: DataFrame) -> DataFrame:
    """Valid request counts per (clock hour, key)."""
    valid = _validated_counts(spark, sink, keys).filter(c("valid"))
    return valid.groupBy(c("hour").alias("window_start"), "api_key").agg(F.sum("n_requests").alias("n_requests"))
