"""Request-log streams over made-up landed files: late rows and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest

from courtside import schemas
from courtside.streaming import requests as streams
from tests.test_registry import keys

T0 = dt.datetime(2025, 2, 1, 10, 15)


def land(spark, folder, rows):
    spark.createDataFrame(rows, schemas.API_REQUESTS).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def req(i, at, key):
    return (i, at, key, "10.0.0.1", "/nightly", "date=2025-01-28")


def test_late_rows_count_in_their_hour_across_restarts(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = streams.StreamPaths(source=f"{run}/land", checkpoint=f"{run}/ck", sink=f"{run}/sink")
    land(spark, paths.source, [req(1, T0, "a1b2c3"), req(2, T0 + dt.timedelta(hours=6), "a1b2c3")])
    streams.run_request_counts(spark, paths, files_per_batch=1)
    # Logged later, but only five hours behind the newest row seen: still counted.
    land(spark, paths.source, [req(3, T0 + dt.timedelta(hours=1), "zzzzzz"),
                               req(4, T0 + dt.timedelta(minutes=5), "a1b2c3")])
    streams.run_request_counts(spark, paths, files_per_batch=1)
    got = {(r["hour"], r["route"]): (r["n_valid"], r["n_invalid"])
           for r in streams.validity_counts_table(spark, paths.sink, keys(spark)).collect()}
    h = dt.datetime(2025, 2, 1, 10)
    assert got == {
        (h, "/nightly"): (2, 0),
        (h + dt.timedelta(hours=1), "/nightly"): (0, 1),
        (h + dt.timedelta(hours=6), "/nightly"): (1, 0),
    }


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
def test_windows_are_clock_hours_in_any_time_zone(spark, zone):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = streams.StreamPaths(source=f"{run}/land", checkpoint=f"{run}/ck", sink=f"{run}/sink")
    # 02:15 and 02:45 on a night when New York's clocks skip that hour.
    at = dt.datetime(2025, 3, 9, 2, 15)
    land(spark, paths.source, [req(1, at, "a1b2c3"), req(2, at + dt.timedelta(minutes=30), "a1b2c3")])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        streams.run_request_counts(spark, paths, files_per_batch=1)
        got = [tuple(r) for r in streams.key_usage_table(spark, paths.sink, keys(spark)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(dt.datetime(2025, 3, 9, 2), "a1b2c3", 2)]


def test_key_usage_windows(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = streams.StreamPaths(source=f"{run}/land", checkpoint=f"{run}/ck", sink=f"{run}/sink")
    land(spark, paths.source, [req(1, T0, "a1b2c3"), req(2, T0, "abcd1234"), req(3, T0, None)])
    land(spark, paths.source, [req(4, T0 + dt.timedelta(minutes=30), "a1b2c3")])
    streams.run_request_counts(spark, paths, files_per_batch=1)
    got = {(r["window_start"], r["api_key"]): r["n_requests"]
           for r in streams.key_usage_table(spark, paths.sink, keys(spark)).collect()}
    h = dt.datetime(2025, 2, 1, 10)
    assert got == {(h, "a1b2c3"): 2, (h, "abcd1234"): 1}
