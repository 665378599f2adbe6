"""Roster players whose names come closest to feed names that the roster lacks.

Two names within two edits still agree after at most two letters are taken out of each. So names meet on what is left
of them after every such removal, an equality join, and only names that meet are compared. Names are compared in lower
case, without accents and with single spaces.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MAX_EDITS = 2
#: Characters of a name that the feed prints.
FEED_NAME_WIDTH = 25


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case, without accents, with single spaces; NULL stays NULL."""

    def plain(name: str) -> str:
        letters = (c for c in unicodedata.normalize("NFKD", name.casefold()) if not unicodedata.combining(c))
        return " ".join("".join(letters).split())

    return names.map(plain, na_action="ignore")


def feed_name(full_name: str) -> Column:
    """``First Rest of name`` as the feed prints it: ``Rest of name, First``, cut at its width."""
    words = f"filter(split({full_name}, '\\\\s+'), w -> w <> '')"
    return F.expr(f"left(concat(array_join(slice({words}, 2, 1000), ' '), ', ', {words}[0]), {FEED_NAME_WIDTH})")


def _with_removals(names: DataFrame) -> DataFrame:
    """(name, left_over): each name with the hash of what is left after every removal of up to two letters."""
    once = "transform(sequence(1, length({0})), i -> concat(left({0}, i - 1), substring({0}, i + 1)))"
    one = names.selectExpr("name", f"if(name = '', array(''), array_append({once.format('name')}, name)) AS shorter")
    two = f"array_distinct(flatten(transform(shorter, n -> if(n = '', array(''), array_append({once.format('n')}, n)))))"
    return one.selectExpr("name", f"explode({two}) AS left_over").withColumn("left_over", F.xxhash64("left_over"))


def close_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """Return (name, other, distance) for plain names within two edits of each other, from two frames of distinct ``name``s.

    A name has hundreds of removals, which Spark's size estimate leaves out: without the hint it would broadcast them all.
    """
    left = _with_removals(names).hint("merge")
    right = _with_removals(others).withColumnRenamed("name", "other")
    met = left.join(right, "left_over").select("name", "other").distinct()
    return met.withColumn("distance", F.expr(f"levenshtein(name, other, {MAX_EDITS})")).where("distance >= 0")


def roster_suggestions(missing: DataFrame, roster: DataFrame) -> DataFrame:
    """The closest roster player for each missing feed name (player_name, n_lines), and how many are within two edits.

    Ties go to active players, then to the smaller id. A name without a candidate keeps its row.
    """
    wanted = missing.select("player_name", "n_lines", plain_name("player_name").alias("name"))
    players = roster.select("*", plain_name(feed_name("full_name")).alias("other")).where("other IS NOT NULL")
    close = close_names(wanted.select("name").distinct(), players.selectExpr("other AS name").distinct())
    best = F.min(F.expr("struct(distance, NOT is_active AS retired, id, full_name)")).alias("best")
    found = close.join(players, "other").groupBy("name").agg(best, F.count("*").alias("n"))
    return wanted.join(found, "name", "left").selectExpr(
        "player_name", "n_lines", "best.id AS candidate_id", "best.full_name AS candidate_name",
        "NOT best.retired AS is_active", "best.distance AS distance", "coalesce(n, 0L) AS n_candidates",
    )
