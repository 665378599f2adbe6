"""Line-level box-score expressions: keys, shooting ratios, double-doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.numeric import div, r2

UNMATCHED_PLAYER = -1

# Stats counted for double- and triple-doubles.
DOUBLE_DIGIT_STATS = ["assists", "blocks", "points_scored", "total_rebounds", "steals"]


# SQL text of the columns identifying one player-game line: (game_date,
# player_id), plus team and player name when the player is unmatched
# (player_id -1), so unmatched players of one date stay apart.
LINE_KEY_SQL = [
    "game_date AS k_date",
    "player_id AS k_player",
    f"CASE WHEN player_id = {UNMATCHED_PLAYER} THEN team ELSE '' END AS k_team",
    f"CASE WHEN player_id = {UNMATCHED_PLAYER} THEN player_name ELSE '' END AS k_name",
]
LINE_KEY = ["k_date", "k_player", "k_team", "k_name"]


def line_key_columns() -> list[Column]:
    """The line-key columns as Column objects."""
    return [F.expr(e) for e in LINE_KEY_SQL]


# SQL text of the player-game id: yyyyMMdd of the game date followed by the
# player id, with ':team:name' appended for unmatched players.
PLAYER_GAME_ID_SQL = (
    "concat(date_format(game_date, 'yyyyMMdd'), CAST(player_id AS STRING),"
    f" CASE WHEN player_id = {UNMATCHED_PLAYER} THEN concat(':', team, ':', player_name)"
    " ELSE '' END)"
)


def player_game_id() -> Column:
    """``yyyyMMdd`` of the game date followed by the player id.

    Unmatched players get ``:team:name`` appended so their lines stay apart.
    """
    return F.expr(PLAYER_GAME_ID_SQL)


def pct(made, att) -> Column:
    """Made over attempts to two decimals; NULL without attempts."""
    return r2(div(made, att))


def double_digit_count() -> Column:
    """How many of the double-digit stats reach 10; NULL when none does.

    1 is a single category, 2 a double-double, 3 a triple-double.
    """
    n = sum((F.when(F.col(s) >= 10, 1).otherwise(0) for s in DOUBLE_DIGIT_STATS), F.lit(0))
    return F.nullif(n, F.lit(0)).cast("int")
