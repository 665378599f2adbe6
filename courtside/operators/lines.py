"""Player lines: stored box-score rows with repeated loads counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.boxscore import LINE_KEY, LINE_KEY_SQL, PLAYER_GAME_ID_SQL, player_game_id

# Short stat names used by every metric, with their box-score sources.
SHORT_STATS = {
    "mp": "minutes_played",
    "fg": "field_goals",
    "fga": "field_goal_attempts",
    "fg3": "three_point_field_goals",
    "fg3a": "three_point_field_goal_attempts",
    "ft": "free_throws",
    "fta": "free_throw_attempts",
    "orb": "offensive_rebounds",
    "drb": "defensive_rebounds",
    "ast": "assists",
    "pf": "personal_fouls",
    "stl": "steals",
    "tov": "turnovers",
    "blk": "blocks",
    "pts": "points_scored",
}

# The stored columns that metrics need.
METRIC_COLUMNS = [
    "game_date", "team", "opponent", "phase", "season", "position", "player_name", "player_id", *SHORT_STATS.values(),
]


def first_per_key(df: DataFrame, key: list, order: list) -> DataFrame:
    """Keep the first row of each key by ``order``.

    ``row_number() == 1`` lets Spark cut each group to one row before the
    shuffle (a partial window group limit), so a repeated key costs one row
    per task, not one per copy.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    ranked = df.select("*", F.row_number().over(w).alias("_rn"))
    return ranked.filter(F.col("_rn") == 1).drop("_rn")


def player_lines(box: DataFrame) -> DataFrame:
    """One row per line key: the stored row with the smallest line_id.

    The key is (game_date, player_id), plus team and player name for
    unmatched players (player_id -1), so the unmatched hot key is split by
    name and never forms one giant group.
    """
    keyed = box.selectExpr("*", *LINE_KEY_SQL)
    return first_per_key(keyed, LINE_KEY, [F.col("line_id").asc()]).drop(*LINE_KEY)


def with_player_game_id(df: DataFrame) -> DataFrame:
    return df.withColumn("id", player_game_id())


def short_stat_lines(lines: DataFrame, fg_includes_threes: bool = False) -> DataFrame:
    """Lines with short stat names plus all makes and attempts.

    Field goals count twos only in the stored feed, so ``made = fg + fg3``
    and ``att = fga + fg3a``. For a feed whose field goals already include
    threes, ``fg_includes_threes`` makes them ``fg`` and ``fga``.
    """
    if fg_includes_threes:
        made, att = "field_goals AS made", "field_goal_attempts AS att"
    else:
        made = "field_goals + three_point_field_goals AS made"
        att = "field_goal_attempts + three_point_field_goal_attempts AS att"
    return lines.selectExpr(
        f"{PLAYER_GAME_ID_SQL} AS id",
        "game_date", "team", "opponent", "phase", "season", "position", "player_name",
        "player_id",
        *[f"{src} AS {short}" for short, src in SHORT_STATS.items()],
        made,
        att,
    )


def player_game_totals(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        f"{PLAYER_GAME_ID_SQL} AS id",
        "game_date",
        "team",
        "player_name",
        "field_goals + three_point_field_goals AS player_fg",
        "field_goal_attempts + three_point_field_goal_attempts AS player_fga",
        "offensive_rebounds + defensive_rebounds AS player_trb",
    )
