"""Team-game totals, opponent pairing and per-line game context.

Every advanced metric needs a team's sums for the game and its opponent's.
They come from two aggregations and one self-join of the aggregates, so the
wide player rows shuffle only once more (for the context join); the team
sums are a tenth of the player rows and shuffle cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.dates import season_of
from courtside.operators.lines import short_stat_lines

# Team totals, in output order.
TOTALS = ["mp", "made", "att", "fg3", "ft", "fta", "orb", "drb", "ast", "pf", "stl", "tov", "blk", "pts"]


def team_game_totals(lines: DataFrame, fg_includes_threes: bool = False) -> DataFrame:
    """Sums per (game_date, team, opponent, phase) over player lines."""
    short = short_stat_lines(lines, fg_includes_threes)
    return short.groupBy("game_date", "team", "opponent", "phase").agg(
        *[F.expr(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}") for c in TOTALS]
    )


def opponent_game_totals(team_totals: DataFrame) -> DataFrame:
    """Sums per (game_date, team), rolled up from the team-game totals."""
    return (
        team_totals.groupBy("game_date", "team")
        .agg(*[F.expr(f"CAST(sum({c}) AS BIGINT) AS {c}") for c in TOTALS])
        .selectExpr("*", "orb + drb AS trb")
    )


def team_opponent_pairing(team_totals: DataFrame) -> DataFrame:
    """Each team-game's totals (t_) beside its opponent's totals (o_).

    A team-game whose opponent has no lines that date drops out.
    """
    opp = opponent_game_totals(team_totals)
    t = team_totals.selectExpr(
        "game_date", "team", "opponent", "phase", *[f"{c} AS t_{c}" for c in TOTALS]
    )
    o = opp.selectExpr("game_date AS o_date", "team AS o_team", *[f"{c} AS o_{c}" for c in TOTALS])
    paired = t.join(
        o, (t["game_date"] == o["o_date"]) & (t["opponent"] == o["o_team"]), "inner"
    )
    return paired.drop("o_date", "o_team")


def one_sided_games(lines: DataFrame) -> DataFrame:
    """Team-games whose opponent has no lines that date, with their line count."""
    short = short_stat_lines(lines)
    games = short.groupBy("game_date", "team", "opponent", "phase").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    present = games.select(F.col("game_date").alias("p_date"), F.col("team").alias("p_team")).distinct()
    return games.join(
        present,
        (games["game_date"] == present["p_date"]) & (games["opponent"] == present["p_team"]),
        "left_anti",
    )


def both_sides(team_totals: DataFrame) -> DataFrame:
    """Each game seen from either team: (season, game_date, phase, team, opponent, pts, opp_pts).

    A game needs two teams that name each other as opponent on the same date and in the same phase.
    """
    own = team_totals.select(season_of("game_date").alias("season"), "game_date", "phase", "team", "opponent", "pts")
    other = team_totals.selectExpr("game_date", "phase", "opponent AS team", "team AS opponent", "pts AS opp_pts")
    return own.where("team <> opponent").join(other, ["game_date", "phase", "team", "opponent"])


#: Stats of a game date are published at this time on the next day.
PUBLISHED_AT = "INTERVAL '1 04' DAY TO HOUR"


def landed_halves(lines: DataFrame) -> DataFrame:
    """(feed, game_date, team, opponent, landed_at, in_time): when each team's lines of a game first landed.

    ``in_time`` tells whether that was before the stats of the date are published.
    """
    halves = lines.where("team <> opponent").groupBy("feed", "game_date", "team", "opponent")
    return halves.agg(F.min("landed_at").alias("landed_at")).withColumn(
        "in_time", F.expr(f"landed_at < CAST(game_date AS TIMESTAMP_NTZ) + {PUBLISHED_AT}")
    )


def feed_coverage(lines: DataFrame) -> DataFrame:
    """Games per (feed, game_date), how many have both teams' lines, and how many had them when the stats are published.

    ``lines`` are good nightly lines with the feed and landed_at of their file. Repeated files change nothing.
    """
    sides = landed_halves(lines).withColumns({"one": F.least("team", "opponent"), "other": F.greatest("team", "opponent")})
    by_game = sides.groupBy("feed", "game_date", "one", "other").agg(
        F.count("*").alias("halves"), F.count_if("in_time").alias("halves_in_time")
    )
    counts = by_game.groupBy("feed", "game_date").agg(
        F.count("*").alias("games"), F.count_if(F.expr("halves = 2")).alias("complete"),
        F.count_if(F.expr("halves_in_time = 2")).alias("on_time"),
    )
    return counts.selectExpr("*", "games - on_time AS late", "games > on_time AS hold")


LINE_STATS = ["mp", "made", "att", "fg", "fga", "fg3", "fg3a", "ft", "fta", "orb", "drb",
              "ast", "pf", "stl", "tov", "blk", "pts"]


def player_game_context(lines: DataFrame, pairing: DataFrame,
                        fg_includes_threes: bool = False) -> DataFrame:
    """Each player line beside its team-game's t_ and o_ totals (and any
    team terms already on ``pairing``). Lines of unpaired team-games drop out."""
    short = short_stat_lines(lines, fg_includes_threes)
    ctx = pairing.drop("opponent", "phase").withColumnRenamed("game_date", "c_date").withColumnRenamed(
        "team", "c_team"
    )
    joined = short.join(
        ctx, (short["game_date"] == ctx["c_date"]) & (short["team"] == ctx["c_team"]), "inner"
    )
    return joined.drop("c_date", "c_team")
