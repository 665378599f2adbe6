"""The API-key registry: new sign-ups, key issuance, validation and audit.

Emails and keys compare exactly (case, spaces and accents matter). Keys are
30 to 40 letters and digits from a secure random source; issued keys are
written once and read back, never regenerated on a retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col

EXISTS = "email already exists"
CREATED = "created"


def registered_keys(keys: DataFrame) -> DataFrame:
    """Distinct registered keys, so a repeated registry key never repeats requests."""
    return keys.select(c("api_key").alias("_reg_key")).filter(c("_reg_key").isNotNull()).distinct()


def with_validity(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``valid``: the request's key equals a registered key exactly.

    Spark broadcasts a registry that is small in bytes, so the request log
    (the largest table, with one hot key) does not shuffle for it; else it
    splits the hot key's partition adaptively.
    """
    reg = registered_keys(keys)
    joined = requests.join(reg, requests["api_key"] == reg["_reg_key"], "left")
    return joined.withColumn("valid", c("_reg_key").isNotNull()).drop("_reg_key")


def new_signup_emails(signups: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct non-NULL sign-up emails not yet registered, with request counts."""
    counts = signups.filter(c("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    known = keys.select("email").distinct()
    return counts.join(known, "email", "left_anti")


def colliding_emails(drafts: DataFrame, keys: DataFrame) -> DataFrame:
    """Emails whose drafted key repeats an existing key or another draft."""
    dup_draft = drafts.groupBy("api_key").agg(F.count(F.lit(1)).alias("n")).filter(c("n") > 1)
    existing = keys.select("api_key").distinct()
    clash = drafts.join(dup_draft.select("api_key"), "api_key", "left_semi").unionByName(
        drafts.join(existing, "api_key", "left_semi")
    )
    return clash.select("email").distinct()


def signup_status(signups: DataFrame, keys_before: DataFrame, issued: DataFrame) -> DataFrame:
    """Status of every distinct non-NULL sign-up email after issuance."""
    emails = signups.filter(c("email").isNotNull()).select("email").distinct()
    known = keys_before.select("email").distinct().withColumn("_known", F.lit(True))
    got = issued.select("email", c("api_key").alias("_new_key"))
    out = emails.join(known, "email", "left").join(got, "email", "left")
    created = c("_known").isNull()
    return out.select(
        "email",
        F.when(created, F.lit(CREATED)).otherwise(F.lit(EXISTS)).alias("status"),
        F.when(created, c("email")).alias("out_email"),
        F.when(created, c("_new_key")).alias("api_key"),
    )
