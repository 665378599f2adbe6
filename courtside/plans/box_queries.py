"""Named queries over the stored box scores.

Each function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions import boxscore as bx
from courtside.functions.names import split_player_name as split_name
from courtside.functions.numeric import div, r2, sum0
from courtside.operators import games, metrics, power, quality, seasons, similar
from courtside.operators.lines import player_game_totals as _player_game_totals
from courtside.operators.lines import player_lines
from courtside.plans.advanced import ADVANCED_COLUMNS, GameFrames
from courtside.plans.ingest import write_advanced_stats
from courtside.sources.tables import read_table
from courtside.workspace import new_run_dir

T_COLS = [f"t_{x}" for x in games.TOTALS]
O_COLS = [f"o_{x}" for x in games.TOTALS]


def _box(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "box_scores")


def _frames(spark: SparkSession, root: str) -> GameFrames:
    return GameFrames.from_box_scores(_box(spark, root))


def team_game_totals(spark: SparkSession, root: str) -> DataFrame:
    """Counting-stat sums of each team in each game (repeated loads once)."""
    return _frames(spark, root).team_totals


def opponent_game_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each team's sums per date, used as the opposing side of its opponent."""
    return games.opponent_game_totals(_frames(spark, root).team_totals)


def team_opponent_pairing(spark: SparkSession, root: str) -> DataFrame:
    """Team-game totals beside the opponent's totals; one-sided games drop out."""
    return _frames(spark, root).pairing.select(
        "game_date", "team", "opponent", "phase", *T_COLS, *O_COLS
    )


def player_game_context(spark: SparkSession, root: str) -> DataFrame:
    """Each paired player line with its team's and opponent's game totals."""
    fr = _frames(spark, root)
    ctx = games.player_game_context(fr.lines, fr.pairing)
    return ctx.select(
        "id", "game_date", "team", "opponent", "player_name", "player_id",
        *[F.col(s).cast("int").alias(s) for s in games.LINE_STATS], *T_COLS, *O_COLS,
    )


def player_game_totals(spark: SparkSession, root: str) -> DataFrame:
    """Made field goals, attempts and total rebounds per player-game."""
    return _player_game_totals(player_lines(_box(spark, root)))


def team_possessions(spark: SparkSession, root: str) -> DataFrame:
    """Possession estimates for both sides of every team-game with their inputs."""
    lines = player_lines(_box(spark, root))
    short = games.short_stat_lines(lines)
    sums = ["made", "att", "fta", "orb", "drb", "tov"]
    team = short.groupBy("game_date", "team", "opponent").agg(*[sum0(s).alias(s) for s in sums])
    opp = team.groupBy("game_date", "team").agg(*[F.sum(s).cast("bigint").alias(s) for s in sums])
    t = team.select("game_date", "team", "opponent", *[F.col(s).alias(f"t_{s}") for s in sums])
    o = opp.select(
        F.col("game_date").alias("o_date"), F.col("team").alias("o_team"),
        *[F.col(s).alias(f"o_{s}") for s in sums],
    )
    pairs = t.join(o, (t["game_date"] == o["o_date"]) & (t["opponent"] == o["o_team"]), "inner")
    pairs = metrics.with_possessions(pairs)
    names = {"made": "fg", "att": "fga", "fta": "fta", "orb": "orb", "drb": "drb", "tov": "tov"}
    return pairs.select(
        "game_date", "team", "opponent",
        *[F.col(f"t_{s}").alias(f"team_{n}") for s, n in names.items()],
        *[F.col(f"o_{s}").alias(f"opp_{n}") for s, n in names.items()],
        F.col("team_poss").alias("team_possessions"),
        F.col("opp_poss").alias("opp_possessions"),
    )


def game_possessions(spark: SparkSession, root: str) -> DataFrame:
    """Each game's possessions: the mean of both sides' estimates."""
    tp = team_possessions(spark, root)
    return tp.select(
        "game_date", "team", "opponent",
        (0.5 * (F.col("team_possessions") + F.col("opp_possessions"))).alias("game_poss"),
    )


# ------------------------------------------------------------- team terms

def _team_terms(spark: SparkSession, root: str, variant: str = metrics.LEGACY) -> DataFrame:
    return _frames(spark, root).team_terms(variant)


def defensive_factors(spark: SparkSession, root: str) -> DataFrame:
    """Opponent rebound and shooting rates, forced-miss weight, defensive possessions."""
    return _team_terms(spark, root).select(
        "game_date", "team", "opponent", "dor_pct", "dfg_pct", "fmwt", "def_poss"
    )


def team_defensive_rating(spark: SparkSession, root: str) -> DataFrame:
    """Points allowed per 100 defensive possessions and per opponent scoring possession."""
    return _team_terms(spark, root).select(
        "game_date", "team", "opponent", "team_def_rating", "d_pts_per_scposs"
    )


def team_offensive_factors(spark: SparkSession, root: str) -> DataFrame:
    """Team scoring possessions, offensive-rebound rate, play rate and rebound weight."""
    return _team_terms(spark, root).select(
        "game_date", "team", "opponent", "team_scposs", "team_orb_pct", "team_play_pct", "orb_weight"
    )


# ----------------------------------------------------------- player terms

_PLAYER_ID_COLS = ["id", "game_date", "team", "opponent", "player_name"]


def _player_metrics(spark: SparkSession, root: str, variant: str = metrics.LEGACY) -> DataFrame:
    return GameFrames.settled(_box(spark, root)).player_metrics(variant)


def defensive_stops(spark: SparkSession, root: str) -> DataFrame:
    """Individual stops plus a minutes-weighted share of team stops."""
    return _player_metrics(spark, root).select(*_PLAYER_ID_COLS, "stops1", "stops2", "stops")


def stop_percentage(spark: SparkSession, root: str) -> DataFrame:
    """Share of opponent possessions each player ended with a stop."""
    return _player_metrics(spark, root).select(*_PLAYER_ID_COLS, "stops", "stop_pct")


def defensive_rating(spark: SparkSession, root: str) -> DataFrame:
    """Team defensive rating moved a fifth of the way toward the player's own."""
    return _player_metrics(spark, root).select(
        *_PLAYER_ID_COLS, "stops", "stop_pct", "team_def_rating", "def_rating"
    )


def usage_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of team plays a player used while on court; NULL at 0 minutes."""
    return _player_metrics(spark, root).select(*_PLAYER_ID_COLS, "usage_rate")


def assisted_share(spark: SparkSession, root: str) -> DataFrame:
    """Estimated share of a player's made baskets that teammates assisted."""
    return _player_metrics(spark, root).select(*_PLAYER_ID_COLS, "floor_share", "qast")


def scoring_possessions(spark: SparkSession, root: str) -> DataFrame:
    """Scoring possessions from field goals, assists, free throws and offensive rebounds."""
    return _player_metrics(spark, root).select(
        *_PLAYER_ID_COLS, "fg_part", "ast_part", "ft_part", "orb_part", "sc_poss"
    )


def total_possessions(spark: SparkSession, root: str) -> DataFrame:
    """Scoring possessions plus missed shots, missed free throws and turnovers."""
    return _player_metrics(spark, root).select(*_PLAYER_ID_COLS, "fgx_poss", "ftx_poss", "tot_poss")


def points_produced(spark: SparkSession, root: str) -> DataFrame:
    """Points produced through scoring, assists and offensive rebounds."""
    return _player_metrics(spark, root).select(
        *_PLAYER_ID_COLS, "pprod_fg", "pprod_ast", "pprod_orb", "pprod"
    )


def offensive_rating(spark: SparkSession, root: str) -> DataFrame:
    """Points produced per 100 possessions with game score, usage and effective FG%."""
    return _player_metrics(spark, root).select(
        "id", "game_score", "usage_rate", "eff_fg_pct", "off_rating"
    )


def _line_metrics(spark: SparkSession, root: str, variant: str = metrics.LEGACY) -> DataFrame:
    """Line-only metrics over every player line, paired game or not."""
    lines = games.short_stat_lines(player_lines(_box(spark, root)))
    return metrics.with_line_terms(lines, variant)


def game_score(spark: SparkSession, root: str) -> DataFrame:
    """Linear one-number summary of each player line."""
    return _line_metrics(spark, root).select("id", "game_date", "team", "player_name", "game_score")


def effective_fg_pct(spark: SparkSession, root: str) -> DataFrame:
    """Effective field-goal percentage of each player line, 0 without attempts."""
    return _line_metrics(spark, root).select("id", "game_date", "team", "player_name", "eff_fg_pct")


# ---------------------------------------------------------- line functions

def player_game_id(spark: SparkSession, root: str) -> DataFrame:
    """Player-game id of every stored row (repeated loads share it)."""
    return _box(spark, root).select("line_id", bx.player_game_id().alias("id"))


def split_player_name(spark: SparkSession, root: str) -> DataFrame:
    """First-name and surname lookup keys of every stored row."""
    first_key, last_key = split_name("player_name")
    return _box(spark, root).select(
        "line_id", "player_name", first_key.alias("first_key"), last_key.alias("last_key")
    )


def shooting_percentages(spark: SparkSession, root: str) -> DataFrame:
    """Field-goal, three-point and free-throw percentages of every stored row."""
    return _box(spark, root).select(
        "line_id",
        bx.pct("field_goals", "field_goal_attempts").alias("fg_pct"),
        bx.pct("three_point_field_goals", "three_point_field_goal_attempts").alias("three_pct"),
        bx.pct("free_throws", "free_throw_attempts").alias("ft_pct"),
    )


def assist_to_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Assists over turnovers of every stored row, two decimals."""
    return _box(spark, root).select("line_id", r2(div("assists", "turnovers")).alias("ast_to"))


def double_digit_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of double-digit categories of every stored row; NULL when none."""
    return _box(spark, root).select("line_id", bx.double_digit_count().alias("dbl_trpl_double"))


NIGHTLY_DATE = "2025-01-28"


def nightly_stats(spark: SparkSession, root: str, game_date: str = NIGHTLY_DATE) -> DataFrame:
    """Box scores of one game date, as the nightly route serves them."""
    box = _box(spark, root).filter(F.col("game_date") == F.lit(game_date).cast("date"))
    return player_lines(box).select(
        bx.player_game_id().alias("id"), "game_date", "team", "opponent", "player_name",
        "player_id", "phase", "minutes_played", "points_scored", "total_rebounds", "assists",
    )


def player_line_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every player line with its percentages, assist ratio and double-digit count beside its stats."""
    return player_lines(_box(spark, root)).select(
        bx.player_game_id().alias("id"), "game_date", "team", "opponent", "player_name", "player_id", "phase",
        "minutes_played", "points_scored", "total_rebounds", "assists",
        bx.pct("field_goals", "field_goal_attempts").alias("fg_pct"),
        bx.pct("three_point_field_goals", "three_point_field_goal_attempts").alias("three_pct"),
        bx.pct("free_throws", "free_throw_attempts").alias("ft_pct"),
        r2(div("assists", "turnovers")).alias("ast_to"),
        bx.double_digit_count().alias("dbl_trpl_double"),
    )


def team_rest_days(spark: SparkSession, root: str) -> DataFrame:
    """Each team's offensive and defensive rating by days of rest; the rest days of every team-game are written as a table."""
    fr = _frames(spark, root)
    path = f"{new_run_dir(spark, 'team_rest_days')}/rest_days"
    seasons.rest_days(fr.team_totals).write.parquet(path)
    rest = spark.read.schema(schemas.REST_DAYS).parquet(path)
    return seasons.rest_day_ratings(metrics.with_possessions(fr.pairing), rest)


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season standings of every league, with current streaks."""
    games_played = games.both_sides(_frames(spark, root).team_totals).filter(F.col("phase") == "regular")
    return seasons.season_standings(games_played, seasons.team_leagues(_box(spark, root)))


def team_power_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each team's rating by point margin, adjusted for the strength of all its opponents."""
    return power.power_ratings(games.both_sides(_frames(spark, root).team_totals))


def one_sided_games(spark: SparkSession, root: str) -> DataFrame:
    """Team-games whose opponent has no lines that date (no possessions for them)."""
    return games.one_sided_games(player_lines(_box(spark, root)))


# ------------------------------------------------------- quality and seasons

def duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    """Player-games loaded more than once, plain repeats told from corrections."""
    return quality.duplicate_loads(_box(spark, root))


def box_score_checks(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose stats contradict each other, one row per broken rule."""
    return quality.box_score_checks(_box(spark, root))


def season_totals_from_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Season totals per player, team, season and phase, summed from box scores."""
    return seasons.season_totals(player_lines(_box(spark, root)))


def season_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top ten scorers by points per game in each season and phase."""
    return seasons.season_leaders(seasons.season_totals(player_lines(_box(spark, root))))


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    """The five players with the most similar per-minute production, for each player of a season."""
    return similar.similar_players(similar.production_profiles(season_totals_from_box_scores(spark, root)))


def double_double_counts(spark: SparkSession, root: str) -> DataFrame:
    """Double- and triple-doubles per player, season and phase."""
    return seasons.double_double_counts(player_lines(_box(spark, root)))


def team_season_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Offensive, defensive and net rating per team, season and phase."""
    return seasons.team_season_ratings(metrics.with_possessions(_frames(spark, root).pairing))


def player_season_advanced(spark: SparkSession, root: str) -> DataFrame:
    """Minutes-weighted season averages of each player's advanced stats."""
    return seasons.player_season_advanced(_player_metrics(spark, root))


def player_rolling_game_score(spark: SparkSession, root: str) -> DataFrame:
    """Each player's mean game score over their last ten games of the season."""
    return seasons.rolling_game_score(_line_metrics(spark, root))


def approx_game_score_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate game-score percentiles per season and position."""
    return seasons.game_score_percentiles(_line_metrics(spark, root))


# ------------------------------------------------------------ stats table

def _written_advanced(spark: SparkSession, root: str, variant: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'advanced_player_stats')}/adv_stats_player"
    write_advanced_stats(_box(spark, root), path, variant)
    return spark.read.schema(schemas.ADVANCED_STATS).parquet(path).select(*ADVANCED_COLUMNS)


def advanced_player_stats(spark: SparkSession, root: str) -> DataFrame:
    """The advanced stats table (legacy arithmetic), written once and read back."""
    return _written_advanced(spark, root, metrics.LEGACY)


def advanced_player_stats_standard(spark: SparkSession, root: str) -> DataFrame:
    """The advanced stats table under the published formulas, written once and read back."""
    return _written_advanced(spark, root, metrics.STANDARD)


def team_four_factors(spark: SparkSession, root: str) -> DataFrame:
    """Shooting, turnover, offensive-rebound and free-throw factors per team-game."""
    pairs = metrics.with_terms(_frames(spark, root).pairing, metrics.four_factor_terms())
    return pairs.select("game_date", "team", "opponent", "phase", "efg_pct", "tov_pct", "orb_pct", "ft_rate")


def team_game_log(spark: SparkSession, root: str) -> DataFrame:
    """Points for and against, possessions and ratings of every paired team-game."""
    return seasons.team_game_log(metrics.with_possessions(_frames(spark, root).pairing))


def player_game_log(spark: SparkSession, root: str) -> DataFrame:
    """Every paired line of a matched player with its advanced stats, as a player page lists them."""
    m = _player_metrics(spark, root).filter(F.col("player_id") != bx.UNMATCHED_PLAYER)
    return m.select(
        "id", "player_id", "season", "phase", "game_date", "team", "opponent",
        F.col("mp").alias("minutes"), F.col("pts").alias("points"),
        "game_score", "usage_rate", "eff_fg_pct", "off_rating", "def_rating",
    )
