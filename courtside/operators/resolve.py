"""Resolve feed names to roster ids.

Names match the way the roster database compared them: case and accents
are ignored (``UNICODE_CI_AI``), every other character counts. The roster
is reduced to one row per collated name (the smallest active id) before the
join, so namesakes never multiply lines. The collated keys are columns
before the join, which lets Spark broadcast a roster that is small in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.boxscore import UNMATCHED_PLAYER
from courtside.functions.names import name_key, rebuild_full_name, split_player_name

c = F.col


def _active(roster: DataFrame) -> DataFrame:
    return roster.filter(c("is_active"))


def first_last_index(roster: DataFrame) -> DataFrame:
    """Smallest active id per collated (first_name, last_name)."""
    return (
        _active(roster)
        .groupBy(name_key("first_name").alias("r_first"), name_key("last_name").alias("r_last"))
        .agg(F.min("id").alias("r_id"))
    )


def full_name_index(roster: DataFrame) -> DataFrame:
    """Smallest active id per collated full_name."""
    return (
        _active(roster)
        .groupBy(name_key("full_name").alias("r_full"))
        .agg(F.min("id").alias("r_full_id"))
    )


def with_name_keys(lines: DataFrame, name: str = "player_name") -> DataFrame:
    first_key, last_key = split_player_name(name)
    return lines.withColumns({"first_key": first_key, "last_key": last_key})


def resolve_player_id(lines: DataFrame, roster: DataFrame, name: str = "player_name") -> DataFrame:
    """Add first_key, last_key and player_id (-1 when no active player matches)."""
    keyed = with_name_keys(lines, name).withColumns({"l_first": name_key("first_key"), "l_last": name_key("last_key")})
    idx = first_last_index(roster)
    joined = keyed.join(idx, (c("l_first") == c("r_first")) & (c("l_last") == c("r_last")), "left")
    return joined.withColumn(
        "player_id", F.coalesce(c("r_id"), F.lit(UNMATCHED_PLAYER).cast("bigint"))
    ).drop("l_first", "l_last", "r_first", "r_last", "r_id")


def resolve_player_id_fallback(rows: DataFrame, roster: DataFrame, name: str = "name_team") -> DataFrame:
    """Add full_name, fallback keys and player_id for season-total names.

    Tries the rebuilt full name first, then first name plus whole surname.
    """
    full_name, fallback_first, fallback_last = rebuild_full_name(name)
    keyed = rows.withColumns({
        "full_name": full_name,
        "fallback_first": fallback_first,
        "fallback_last": fallback_last,
    }).withColumns({
        "l_full": name_key("full_name"),
        "l_first": name_key("fallback_first"),
        "l_last": name_key("fallback_last"),
    })
    by_full = full_name_index(roster)
    by_parts = first_last_index(roster)
    joined = keyed.join(by_full, c("l_full") == c("r_full"), "left").join(
        by_parts, (c("l_first") == c("r_first")) & (c("l_last") == c("r_last")), "left"
    )
    return joined.withColumn(
        "player_id",
        F.coalesce(c("r_full_id"), c("r_id"), F.lit(UNMATCHED_PLAYER).cast("bigint")),
    ).drop("l_full", "l_first", "l_last", "r_full", "r_full_id", "r_first", "r_last", "r_id")


def unmatched_players(resolved: DataFrame) -> DataFrame:
    """Names without a roster id, how often they appear, first and last date."""
    return (
        resolved.filter(c("player_id") == UNMATCHED_PLAYER)
        .groupBy("player_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
