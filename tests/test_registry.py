"""Key registry scenarios on a two-document registry (emails and keys made up)."""

from __future__ import annotations

import datetime as dt
import tempfile

from courtside import schemas
from courtside.operators import registry
from courtside.operators.tables import AppendOnlyTable

SEED = [("a" * 24, "abc@abc.com", "a1b2c3", dt.datetime(2025, 1, 1)),
        ("b" * 24, "xyz@abc.com", "abcd1234", dt.datetime(2025, 1, 1))]


def keys(spark):
    return spark.createDataFrame(SEED, schemas.API_KEYS)


def signups(spark, emails):
    return spark.createDataFrame(
        [(i, e, dt.datetime(2025, 2, 1)) for i, e in enumerate(emails)], schemas.SIGNUP_REQUESTS
    )


def test_new_signup_emails(spark):
    got = {r["email"]: r["n_requests"] for r in registry.new_signup_emails(
        signups(spark, ["abc@abc.com", "abcd@abc.com", "abcd@abc.com", "ABC@abc.com", None]), keys(spark)
    ).collect()}
    assert got == {"abcd@abc.com": 2, "ABC@abc.com": 1}


def test_validate(spark):
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2025, 2, 1), "a1b2c3", "10.0.0.1", "/nightly", "date=2025-01-28"),
         (2, dt.datetime(2025, 2, 1), "zzzzzz", "10.0.0.1", "/nightly", "date=2025-01-28"),
         (3, dt.datetime(2025, 2, 1), None, "10.0.0.2", "/players", "active=1"),
         (4, dt.datetime(2025, 2, 1), "A1B2C3", "10.0.0.2", "/players", "active=1")],
        schemas.API_REQUESTS,
    )
    dup_keys = keys(spark).unionByName(keys(spark))
    got = {r["request_id"]: r["valid"] for r in registry.with_validity(reqs, dup_keys).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}
