"""What corrected box scores change in the published stats.

The box-score table keeps the first load of each line, so corrections that land later never reach the ratings. Here
each line key gets both its published and its latest version, from one grouping of all stored and landed versions.
Ratings are recomputed only for the games that a differing version touches, once for either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.boxscore import LINE_KEY, LINE_KEY_SQL
from courtside.operators.lines import METRIC_COLUMNS
from courtside.plans.advanced import GameFrames

METRICS = {
    "stops": "stops", "stops_pct": "stop_pct", "team_def_rating": "team_def_rating", "def_rating": "def_rating",
    "game_score": "game_score", "usage_rate": "usage_rate", "eff_fg_pct": "eff_fg_pct", "off_rating": "off_rating",
}
#: Metrics that differ by no more than this are the same.
TOLERANCE = 0.000001

_LINE = f"struct({', '.join(METRIC_COLUMNS)})"


def line_versions(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """The published and the latest version of each line key, as structs of the metric columns.

    ``stored`` holds box-score rows, ``parsed`` good nightly lines with player_id, season, landed_at and their place.
    Published is the stored row with the smallest line_id, else the earliest landed line. Latest is the version that came
    last; at the same time, landed lines count as later than stored rows.
    """
    rows = stored.selectExpr(
        *LINE_KEY_SQL, f"{_LINE} AS line",
        "struct(0 AS landed, CAST(NULL AS TIMESTAMP_NTZ) AS at, line_id AS id, 0 AS page, 0 AS line) AS first",
        "struct(loaded_at AS at, 0 AS landed, line_id AS id, 0 AS page, 0 AS line) AS last",
    )
    lines = parsed.selectExpr(
        *LINE_KEY_SQL, f"{_LINE} AS line",
        "struct(1 AS landed, landed_at AS at, file_id AS id, page_no AS page, line_no AS line) AS first",
        "struct(landed_at AS at, 1 AS landed, file_id AS id, page_no AS page, line_no AS line) AS last",
    )
    versions = rows.unionByName(lines).groupBy(*LINE_KEY)
    return versions.agg(F.min_by("line", "first").alias("published"), F.max_by("line", "last").alias("latest"))


def _team_dates(lines: DataFrame, team: str) -> DataFrame:
    return lines.selectExpr("game_date AS d", f"{team} AS t")


def _of_teams(lines: DataFrame, teams: DataFrame) -> DataFrame:
    return lines.join(teams, (lines.game_date == teams.d) & (lines.team == teams.t), "left_semi")


def _metrics(lines: DataFrame, corrected_teams: DataFrame, prefix: str) -> DataFrame:
    """Advanced stats of the lines whose team or opponent has a correction on that date."""
    columns = [f"{source} AS {prefix}_{name}" for name, source in METRICS.items()]
    names = [f"{name} AS {prefix}_{name}" for name in ("game_date", "team", "player_name")]
    rated = GameFrames.from_lines(lines).player_metrics().selectExpr("id", "opponent", *names, *columns)
    rated = rated.checkpoint()  # planning the joins below together with all metric terms would take minutes
    one, other = corrected_teams.alias("one"), corrected_teams.alias("other")
    touched = rated.join(one, F.expr(f"{prefix}_game_date = one.d AND {prefix}_team = one.t"), "left").join(
        other, F.expr(f"{prefix}_game_date = other.d AND opponent = other.t"), "left"
    )
    return touched.where("one.t IS NOT NULL OR other.t IS NOT NULL").select(*(c for c in rated.columns if c != "opponent"))


def stat_corrections(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Player lines whose advanced stats differ between the published and the latest versions, with both values.

    A correction changes the totals of its team, which enter the ratings of both teams' players on that date. So the lines
    of the corrected teams and of all teams that they play are read, in both versions, and nothing else.
    """
    versions = line_versions(stored, parsed).checkpoint()
    changed = versions.where("NOT published <=> latest")
    corrected = changed.selectExpr("explode(array(published, latest)) AS line").select("line.*")
    teams = _team_dates(corrected, "team").distinct().checkpoint()

    both = versions.selectExpr("explode(array(published, latest)) AS line").select("line.game_date", "line.team", "line.opponent")
    met = _of_teams(both, teams)
    meeting = both.join(teams, (both.game_date == teams.d) & (both.opponent == teams.t), "left_semi")
    needed = teams.union(_team_dates(met, "opponent")).union(_team_dates(meeting, "team")).distinct().checkpoint()

    old = _metrics(_of_teams(versions.select("published.*"), needed).checkpoint(), teams, "old")
    new = _metrics(_of_teams(versions.select("latest.*"), needed).checkpoint(), teams, "new")
    same = " AND ".join(
        f"(abs(old_{m} - new_{m}) <= {TOLERANCE} OR (old_{m} IS NULL AND new_{m} IS NULL))" for m in METRICS
    )
    compared = old.withColumn("_old", F.lit(True)).join(new.withColumn("_new", F.lit(True)), "id", "full_outer")
    differing = compared.where(f"_old IS NULL OR _new IS NULL OR NOT coalesce({same}, false)")
    return differing.selectExpr(
        "id", *(f"if(_new, new_{name}, old_{name}) AS {name}" for name in ("game_date", "team", "player_name")),
        *(f"{side}_{m}" for m in METRICS for side in ("old", "new")),
    )
