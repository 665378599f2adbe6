"""Declared schemas of the stored tables and of the fixed-width report layouts.

Nothing is inferred: every table is read with one of these ``StructType``s
and every report line is cut by one of the layouts below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Counting stats of a box-score line, in feed order.
BOX_STATS = [
    "games_played", "minutes_played", "field_goals", "field_goal_attempts",
    "three_point_field_goals", "three_point_field_goal_attempts", "free_throws",
    "free_throw_attempts", "offensive_rebounds", "defensive_rebounds", "total_rebounds",
    "assists", "personal_fouls", "disqualifications", "steals", "turnovers", "blocks",
    "points_scored",
]


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "DATE": T.DateType(), "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _fields(spec: str) -> T.StructType:
    """Build a StructType from ``"name TYPE, name TYPE"`` text."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


BOX_SCORES = _fields(
    "line_id BIGINT, game_date DATE, team STRING, opponent STRING, player_name STRING, "
    "position STRING, " + ", ".join(f"{s} INT" for s in BOX_STATS) + ", "
    "player_id BIGINT, phase STRING, season INT, source_file STRING, loaded_at TIMESTAMP_NTZ"
)

ACTIVE_PLAYERS = _fields(
    "id BIGINT, full_name STRING, first_name STRING, last_name STRING, is_active BOOLEAN"
)

REPORT_FILES = _fields(
    "file_id BIGINT, feed STRING, report_kind STRING, file_name STRING, "
    "landed_at TIMESTAMP_NTZ, content STRING"
)

API_KEYS = _fields("doc_id STRING, email STRING, api_key STRING, created_at TIMESTAMP_NTZ")

SIGNUP_REQUESTS = _fields("request_id BIGINT, email STRING, requested_at TIMESTAMP_NTZ")

API_REQUESTS = _fields(
    "request_id BIGINT, requested_at TIMESTAMP_NTZ, api_key STRING, client_ip STRING, "
    "route STRING, params STRING"
)

REST_DAYS = _fields(
    "season INT, phase STRING, game_date DATE, team STRING, opponent STRING, rest_days INT"
)

TABLES = {
    "box_scores": BOX_SCORES,
    "active_players": ACTIVE_PLAYERS,
    "report_files": REPORT_FILES,
    "api_keys": API_KEYS,
    "signup_requests": SIGNUP_REQUESTS,
    "api_requests": API_REQUESTS,
}

# Fixed-width report layouts: (column, width, type) in line order. Types are
# "date", "int", "double" or "string". Widths are those the feed prints.

# Nightly box score, 23 fields over 121 characters (both phases).
NIGHTLY_LAYOUT = [
    ("game_date", 11, "date"), ("team", 4, "string"), ("opponent", 4, "string"),
    ("player_name", 25, "string"), ("position", 7, "string"),
    ("games_played", 2, "int"), ("minutes_played", 5, "int"), ("field_goals", 3, "int"),
    ("field_goal_attempts", 4, "int"), ("three_point_field_goals", 4, "int"),
    ("three_point_field_goal_attempts", 5, "int"), ("free_throws", 3, "int"),
    ("free_throw_attempts", 4, "int"), ("offensive_rebounds", 4, "int"),
    ("defensive_rebounds", 4, "int"), ("total_rebounds", 4, "int"), ("assists", 5, "int"),
    ("personal_fouls", 4, "int"), ("disqualifications", 3, "int"), ("steals", 5, "int"),
    ("turnovers", 3, "int"), ("blocks", 4, "int"), ("points_scored", 4, "int"),
]

# Regular-season totals, 28 fields over 172 characters.
CUMULATIVE_REGULAR_LAYOUT = [
    ("scope", 6, "string"), ("team", 4, "string"), ("rs", 4, "string"),
    ("name_team", 38, "string"), ("games_played", 3, "int"), ("games_started", 3, "int"),
    ("tot_min", 6, "int"), ("fg", 5, "int"), ("fga", 6, "int"), ("fg_pct", 6, "double"),
    ("fg3", 5, "int"), ("fg3a", 5, "int"), ("fg3_pct", 6, "double"), ("ft", 5, "int"),
    ("fta", 5, "int"), ("ft_pct", 6, "double"), ("off_reb", 5, "int"), ("def_reb", 5, "int"),
    ("tot_reb", 5, "int"), ("ast", 5, "int"), ("pf", 5, "int"), ("dq", 5, "int"),
    ("st", 5, "int"), ("tr_ovr", 5, "int"), ("blks", 5, "int"), ("tot_pts", 6, "int"),
    ("ppg", 5, "double"), ("high", 3, "int"),
]

# Playoff totals, 26 fields over 173 characters; four are dropped after parsing.
CUMULATIVE_PLAYOFFS_LAYOUT = [
    ("ident", 7, "string"), ("scope", 6, "string"), ("team", 4, "string"),
    ("roster_sts", 4, "string"), ("name", 24, "string"), ("team_name_2", 32, "string"),
    ("gms", 2, "int"), ("gms_start", 5, "int"), ("minutes", 6, "int"), ("fg", 5, "int"),
    ("fga", 5, "int"), ("fg3", 4, "int"), ("fg3a", 7, "int"), ("ft", 4, "int"),
    ("fta", 5, "int"), ("off_rbd", 5, "int"), ("def_rbd", 4, "int"), ("tot_rbd", 6, "int"),
    ("ast", 6, "int"), ("pf", 4, "int"), ("dq", 4, "int"), ("stl", 6, "int"),
    ("tov", 4, "int"), ("blk", 6, "int"), ("pts", 5, "int"), ("hi", 3, "int"),
]
PLAYOFF_DROPPED = ["ident", "scope", "roster_sts", "team_name_2"]


def layout_width(layout) -> int:
    return sum(w for _, w, _ in layout)

#: The advanced stats table, one row per paired player line.
ADVANCED_STATS = (
    "id string, game_date date, team string, opponent string, player_name string, stops double, stops_pct double, "
    "team_def_rating double, def_rating double, game_score double, usage_rate double, eff_fg_pct double, off_rating double"
)

#: Season totals of each feed's latest cumulative report.
SEASON_SNAPSHOTS = (
    "feed string, phase string, scope string, ident string, team string, player_name string, player_id bigint, "
    "games_played int, games_started int, minutes int, fg int, fga int, fg_pct double, fg3 int, fg3a int, fg3_pct double, "
    "ft int, fta int, ft_pct double, orb int, drb int, trb int, ast int, pf int, dq int, stl int, tov int, blk int, "
    "pts int, ppg double, high int, file_id bigint, landed_at timestamp_ntz"
)

# Box-score lines with their id and derived stats, as the nightly load keeps them.
ENRICHED_LINES = _fields(
    "id STRING, game_date DATE, team STRING, opponent STRING, player_name STRING, position STRING, "
    + ", ".join(f"{s} INT" for s in BOX_STATS)
    + ", player_id BIGINT, phase STRING, season INT, field_goal_percentage DOUBLE, three_point_percentage DOUBLE, "
    "free_throw_percentage DOUBLE, assist_to_turnover DOUBLE, dbl_trpl_double INT"
)
