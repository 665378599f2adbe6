"""Data-quality views of the stored box scores."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.boxscore import LINE_KEY, line_key_columns
from courtside.schemas import BOX_STATS

c = F.col


def duplicate_loads(box: DataFrame) -> DataFrame:
    """Line keys loaded more than once; ``corrected`` when their stats differ.

    Versions are distinct tuples of the 18 stats, NULL equal to NULL.
    """
    keyed = box.select("*", *line_key_columns())
    grouped = keyed.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.count_distinct(F.struct(*BOX_STATS)).alias("n_versions"),
        F.min_by("team", "line_id").alias("team"),
        F.min_by("player_name", "line_id").alias("player_name"),
    )
    return grouped.filter(c("n_rows") >= 2).select(
        c("k_date").alias("game_date"), c("k_player").alias("player_id"), "team", "player_name",
        "n_rows", "first_line_id", "last_line_id", "n_versions",
        (c("n_versions") > 1).alias("corrected"),
    )


_OTHER_STATS = [s for s in BOX_STATS if s not in ("games_played", "minutes_played")]

# Rules a stored row can break, as SQL predicates. A rule that reads a NULL
# stat is not broken, whatever its other stats say.
CHECK_RULES = {
    "rebounds": "total_rebounds <> offensive_rebounds + defensive_rebounds",
    "points": "points_scored <> 2 * field_goals + 3 * three_point_field_goals + free_throws",
    "made_over_attempts": "field_goals > field_goal_attempts"
    " OR three_point_field_goals > three_point_field_goal_attempts"
    " OR free_throws > free_throw_attempts",
    "fouls": "personal_fouls > 6",
    "no_minutes": "minutes_played = 0 AND (" + " OR ".join(f"{s} > 0" for s in _OTHER_STATS) + ")",
    "negative": " OR ".join(f"{s} < 0" for s in BOX_STATS),
}


def _all_known(predicate: str) -> str:
    """SQL text: no stat that the predicate reads is NULL."""
    return " AND ".join(f"{s} IS NOT NULL" for s in BOX_STATS if re.search(rf"\b{s}\b", predicate))


def box_score_checks(box: DataFrame) -> DataFrame:
    """One row per (line_id, rule) a stored row breaks."""
    flags = ", ".join(
        f"CASE WHEN ({pred}) AND {_all_known(pred)} THEN '{name}' END" for name, pred in CHECK_RULES.items()
    )
    return box.selectExpr("line_id", f"explode(array_compact(array({flags}))) AS rule")
