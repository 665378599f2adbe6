"""Season-level aggregates of player lines and team-games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.boxscore import UNMATCHED_PLAYER, double_digit_count
from courtside.functions.dates import season_of
from courtside.functions.numeric import div, sum0

c = F.col

# Percentile estimates keep a relative rank error of about 1/accuracy.
PERCENTILE_ACCURACY = 10_000


def season_totals(lines: DataFrame) -> DataFrame:
    """Per (season, phase, team, player_id, player_name): games with minutes and stat sums."""
    return (
        lines.groupBy("season", "phase", "team", "player_id", "player_name")
        .agg(
            F.count(F.when(c("minutes_played") > 0, 1)).alias("games"),
            sum0("minutes_played").alias("minutes"),
            sum0("points_scored").alias("points"),
            sum0("total_rebounds").alias("rebounds"),
            sum0("assists").alias("assists"),
            sum0("steals").alias("steals"),
            sum0("blocks").alias("blocks"),
            sum0("turnovers").alias("turnovers"),
        )
        .withColumn("ppg", div("points", "games"))
    )


def season_leaders(totals: DataFrame, top: int = 10, min_games: int = 10) -> DataFrame:
    """Top scorers by points per game per (season, phase), across teams.

    ``row_number() <= top`` lets Spark keep only ``top`` rows per group in
    each task before the shuffle.
    """
    per_player = (
        totals.filter(c("player_id") != UNMATCHED_PLAYER)
        .groupBy("season", "phase", "player_id")
        .agg(F.sum("games").alias("games"), F.sum("points").alias("points"))
        .filter(c("games") >= min_games)
        .withColumn("ppg", c("points") / c("games"))
    )
    w = Window.partitionBy("season", "phase").orderBy(
        c("ppg").desc(), c("points").desc(), c("player_id").asc()
    )
    ranked = per_player.withColumn("rank", F.row_number().over(w)).filter(c("rank") <= top)
    return ranked.select(
        "season", "phase", c("rank").cast("int").alias("rank"), "player_id", "games", "points", "ppg"
    )


def double_double_counts(lines: DataFrame) -> DataFrame:
    """Double- and triple-doubles per (season, phase, player_id) of matched players."""
    n = double_digit_count()
    return (
        lines.filter(c("player_id") != UNMATCHED_PLAYER)
        .groupBy("season", "phase", "player_id")
        .agg(
            F.count(F.when(n >= 2, 1)).alias("doubles"),
            F.count(F.when(n >= 3, 1)).alias("triples"),
        )
    )


def team_season_ratings(pairs_with_poss: DataFrame) -> DataFrame:
    """Offensive, defensive and net rating per (season, phase, team) per 100 possessions."""
    rated = pairs_with_poss.filter(c("game_poss").isNotNull()).withColumn(
        "season", season_of("game_date")
    )
    agg = rated.groupBy("season", "phase", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("t_pts").cast("bigint").alias("pts_for"),
        F.sum("o_pts").cast("bigint").alias("pts_against"),
        F.sum("game_poss").alias("poss"),
    )
    return agg.withColumns({
        "off_rtg": 100 * div("pts_for", "poss"),
        "def_rtg": 100 * div("pts_against", "poss"),
    }).withColumn("net_rtg", c("off_rtg") - c("def_rtg"))


def player_season_advanced(rows: DataFrame) -> DataFrame:
    """Minutes-weighted season averages of advanced stats per matched player.

    ``rows`` carries season, phase, player_id, mp and the metric columns.
    """
    played = c("mp") > 0
    metrics = ["def_rating", "off_rating", "usage_rate", "game_score"]
    aggs = [
        F.count(F.when(played, 1)).alias("games"),
        F.sum(F.when(played, c("mp"))).cast("bigint").alias("minutes"),
    ]
    for m in metrics:
        ok = played & c(m).isNotNull()
        aggs.append(F.sum(F.when(ok, c(m) * c("mp"))).alias(f"_{m}_w"))
        aggs.append(F.sum(F.when(ok, c("mp"))).alias(f"_{m}_m"))
    agg = (
        rows.filter(c("player_id") != UNMATCHED_PLAYER)
        .groupBy("season", "phase", "player_id")
        .agg(*aggs)
    )
    return agg.select(
        "season", "phase", "player_id", "games", F.coalesce(c("minutes"), F.lit(0)).alias("minutes"),
        *[div(f"_{m}_w", f"_{m}_m").alias(m) for m in metrics],
    )


def rolling_game_score(lines: DataFrame, games: int = 10) -> DataFrame:
    """Mean game score over each matched player's last ``games`` lines of the season."""
    w = (
        Window.partitionBy("player_id", "season")
        .orderBy("game_date", "id")
        .rowsBetween(-(games - 1), Window.currentRow)
    )
    return lines.filter(c("player_id") != UNMATCHED_PLAYER).select(
        "id", "player_id", "game_date",
        F.count(F.lit(1)).over(w).cast("int").alias("n_games"),
        F.avg("game_score").over(w).alias("rolling_mean"),
    )


def game_score_percentiles(lines: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile game score per (season, position)."""
    played = lines.filter((c("mp") > 0) & c("game_score").isNotNull())
    agg = played.groupBy("season", "position").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("game_score", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY).alias("p"),
    )
    return agg.select(
        "season", "position", "n_lines",
        F.get("p", 0).alias("p10"), F.get("p", 1).alias("p50"), F.get("p", 2).alias("p90"),
    )


def team_game_log(pairs_with_poss: DataFrame) -> DataFrame:
    """Per team-game: points for and against, estimated possessions and ratings."""
    return pairs_with_poss.selectExpr(
        "game_date", "team", "opponent", "phase",
        "t_pts AS pts_for", "o_pts AS pts_against", "game_poss",
        "100D * try_divide(t_pts, game_poss) AS off_rtg",
        "100D * try_divide(o_pts, game_poss) AS def_rtg",
    ).selectExpr("*", "off_rtg - def_rtg AS net_rtg")


def rest_days(team_totals: DataFrame) -> DataFrame:
    """(season, phase, game_date, team, opponent, rest_days): days since the team's latest earlier game date of the season.

    Every team-game counts as played, in either phase, also when its opponent has no lines.
    """
    played = team_totals.select(season_of("game_date").alias("season"), "phase", "game_date", "team", "opponent")
    dates = played.select("season", "team", "game_date").distinct()
    previous = F.lag("game_date").over(Window.partitionBy("season", "team").orderBy("game_date"))
    gaps = dates.withColumn("rest_days", F.date_diff("game_date", previous))
    return played.join(gaps, ["season", "team", "game_date"]).select(*played.columns, "rest_days")


def rest_day_ratings(pairs_with_poss: DataFrame, rest: DataFrame) -> DataFrame:
    """Ratings per (season, phase, team, rest_bucket): 'first' game of the season, '1' to '3' days of rest, or '4+'."""
    bucket = "CASE WHEN rest_days IS NULL THEN 'first' WHEN rest_days >= 4 THEN '4+' ELSE CAST(rest_days AS STRING) END"
    agg = (
        pairs_with_poss.filter(c("game_poss").isNotNull())
        .join(rest, ["game_date", "phase", "team", "opponent"])
        .groupBy("season", "phase", "team", F.expr(bucket).alias("rest_bucket"))
        .agg(
            F.count(F.lit(1)).alias("games"), F.sum("t_pts").alias("_for"), F.sum("o_pts").alias("_against"),
            F.sum("game_poss").alias("_poss"),
        )
    )
    return agg.select(
        "season", "phase", "team", "rest_bucket", "games",
        (100 * div("_for", "_poss")).alias("off_rtg"), (100 * div("_against", "_poss")).alias("def_rtg"),
    )


def team_leagues(box: DataFrame) -> DataFrame:
    """(season, team, league): the folder of the files that a team's lines came from, the first by name if several."""
    league = F.substring_index("source_file", "/", 1)
    return box.groupBy(season_of("game_date").alias("season"), "team").agg(F.min(league).alias("league"))


def season_standings(games: DataFrame, leagues: DataFrame) -> DataFrame:
    """Wins, losses, ties, point difference, current streak and rank within the league, per (season, team).

    ``games`` has a row for each side of a game. A streak counts the latest games with the same result: above 0 for wins,
    below for losses, 0 after a tie. Teams with equal records share a rank.
    """
    of_team = Window.partitionBy("season", "team")
    latest_first = of_team.orderBy(c("game_date").desc(), c("opponent").desc())
    results = (
        games.withColumn("result", F.expr("CAST(sign(pts - opp_pts) AS INT)"))
        .withColumn("last_result", F.first("result").over(latest_first))
        .withColumn("changes", F.count_if(c("result") != c("last_result")).over(latest_first))
    )
    table = results.groupBy("season", "team").agg(
        F.count("*").alias("games"), *(F.count_if(c("result") == r).alias(n) for n, r in (("wins", 1), ("losses", -1), ("ties", 0))),
        F.sum(c("pts") - c("opp_pts")).alias("pts_diff"),
        F.sum(F.when(c("changes") == 0, c("last_result")).otherwise(0)).cast("int").alias("streak"),
    )
    rated = table.withColumn("win_pct", F.expr("(wins + ties / 2) / games")).join(leagues, ["season", "team"])
    rank = F.rank().over(Window.partitionBy("season", "league").orderBy(c("win_pct").desc(), c("pts_diff").desc()))
    return rated.select(
        "season", "league", "team", rank.alias("rank"), "games", "wins", "losses", "ties", "win_pct", "pts_diff", "streak"
    )
