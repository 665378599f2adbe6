"""Players with similar production: a nearest-neighbour join that searches nearby cells only.

Each season's profiles are dealt to cells, each around a profile picked by hash, about as many cells as the root of the
number of profiles. A player's own cell gives a first list of neighbours. The farthest of them bounds the search: a cell
whose players must all be farther away is left out. So no neighbour is lost, and no player meets all others.

Players with equal profiles are searched for once, and only the first few of them are needed as neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.boxscore import UNMATCHED_PLAYER

c = F.col

PRODUCTION = ["points", "rebounds", "assists", "steals", "blocks", "turnovers"]
MIN_GAMES = 10
NEIGHBOURS = 5
#: Players that look for neighbours in one cell within one task; more are split.
SEARCHES_A_TASK = 50_000
#: Distances held at once within a task.
DISTANCES_AT_ONCE = 2_000_000


def production_profiles(totals: DataFrame) -> DataFrame:
    """(season, player_id, profile) of regular-season players with ``MIN_GAMES`` games.

    A profile holds each stat per minute, in standard deviations from the season's mean; 0 where all players are equal.
    """
    players = (
        totals.filter((c("phase") == "regular") & (c("player_id") != UNMATCHED_PLAYER))
        .groupBy("season", "player_id")
        .agg(*(F.sum(name).alias(name) for name in ["games", "minutes", *PRODUCTION]))
        .filter((c("games") >= MIN_GAMES) & (c("minutes") > 0))
        .select("season", "player_id", *((c(name) / c("minutes")).alias(name) for name in PRODUCTION))
    )
    scales = players.groupBy("season").agg(*(
        F.struct(F.avg(name).alias("mean"), F.when(F.min(name) < F.max(name), F.stddev_pop(name)).alias("deviation")).alias(f"{name}_scale")
        for name in PRODUCTION
    ))
    scaled = [f"coalesce(({name} - {name}_scale.mean) / {name}_scale.deviation, 0D)" for name in PRODUCTION]
    return players.join(scales, "season").selectExpr("season", "player_id", f"array({', '.join(scaled)}) AS profile")


def _distance(a: str, b: str) -> str:
    return f"sqrt(aggregate(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), 0D, (s, v) -> s + v))"


def _in_cells(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The points with their cell, and per season the list of all cells with their radius."""
    sizes = points.groupBy("season").agg(F.count("*").alias("n"), F.min(F.xxhash64("profile")).alias("first"))
    picked = "xxhash64(profile) = first OR pmod(xxhash64(profile), 1000000007) < 1000000007 / sqrt(n)"
    centres = points.join(sizes, "season").filter(picked).groupBy("season").agg(F.sort_array(F.collect_list("profile")).alias("centres"))
    away = points.join(centres, "season").withColumn("away", F.expr(f"transform(centres, p -> {_distance('p', 'profile')})"))
    placed = away.selectExpr(
        "season", "profile", "ids", "CAST(array_position(away, array_min(away)) AS INT) AS cell", "array_min(away) AS from_centre",
        "centres[array_position(away, array_min(away)) - 1] AS centre",
    ).checkpoint()
    cells = placed.groupBy("season", "cell", "centre").agg(F.max("from_centre").alias("radius"))
    return placed.drop("centre"), cells.groupBy("season").agg(F.collect_list(F.struct("cell", "centre", "radius")).alias("cells"))


def _search(searches: DataFrame, placed: DataFrame, wanted: int) -> DataFrame:
    """(season, head, distance, other_id): the nearest ``wanted`` players of the named cell, for each search."""
    parts = searches.groupBy("season", "cell").agg((F.count("*") / SEARCHES_A_TASK).cast("int").alias("last_part"))
    split = searches.join(parts, ["season", "cell"]).withColumn("part", F.expr("pmod(xxhash64(head), last_part + 1)"))
    members = placed.select("season", "cell", "profile", "ids").join(parts, ["season", "cell"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), c("last_part").cast("long")))
    )

    def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        columns = ["season", "head", "distance", "other_id"]
        if left.empty or right.empty:
            return pd.DataFrame(columns=columns)
        right = right.explode("ids").sort_values("ids")
        ids, there, here = right["ids"].to_numpy(np.int64), np.stack(right["profile"]), np.stack(left["profile"])
        found, step = [], max(1, DISTANCES_AT_ONCE // len(ids))
        for at in range(0, len(here), step):
            some = here[at : at + step]
            distance = np.sqrt(sum((some[:, k, None] - there[None, :, k]) ** 2 for k in range(there.shape[1])))
            # Players are in order of their id, which a stable sort keeps among equal distances.
            best = np.argsort(distance, axis=1, kind="stable")[:, :wanted]
            heads = np.repeat(left["head"].to_numpy()[at : at + step], best.shape[1])
            found.append(pd.DataFrame({"head": heads, "distance": np.take_along_axis(distance, best, 1).ravel(), "other_id": ids[best].ravel()}))
        return pd.concat(found).assign(season=left["season"].iloc[0])[columns]

    key = ["season", "cell", "part"]
    members = members.select(*key, "profile", "ids").toDF(*key, "profile", "ids")  # columns of its own, apart from the searches'
    grouped = split.select(*key, "head", "profile").groupBy(*key).cogroup(members.groupBy(*key))
    return grouped.applyInPandas(nearest, "season int, head long, distance double, other_id long")


def similar_players(profiles: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(season, player_id, rank, other_id, distance): each player's nearest others of the season, ties to the smaller id."""
    profiles = profiles.checkpoint()
    wanted = neighbours + 1  # a search also finds the player itself
    ranked = profiles.selectExpr("*", "row_number() OVER (PARTITION BY season, profile ORDER BY player_id) AS place")
    points = ranked.filter(c("place") <= wanted).groupBy("season", "profile").agg(F.sort_array(F.collect_list("player_id")).alias("ids"))
    placed, cells = _in_cells(points.checkpoint())
    searches = placed.withColumn("head", c("ids")[0])
    near = _search(searches, placed, wanted).checkpoint()
    # Without enough players in the own cell, nothing bounds the search.
    bounds = near.groupBy("season", "head").agg(F.expr(f"if(count(*) >= {wanted}, max(distance), double('Infinity'))").alias("bound"))
    least = f"{_distance('x.centre', 'profile')} - x.radius"
    others = (
        searches.join(bounds, ["season", "head"]).join(cells, "season")
        .selectExpr("season", "head", "profile", f"explode(filter(cells, x -> x.cell <> cell AND {least} <= bound + 1e-9)) AS x")
        .selectExpr("season", "head", "profile", "x.cell AS cell").checkpoint()
    )
    every = near.unionByName(_search(others, placed, wanted))
    order = "row_number() OVER (PARTITION BY season, head ORDER BY distance, other_id) AS place"
    nearest = every.selectExpr("*", order).filter(c("place") <= wanted)
    lists = nearest.groupBy("season", "head").agg(F.sort_array(F.collect_list(F.struct("distance", "other_id"))).alias("found"))
    by_profile = searches.select("season", "head", "profile").join(lists, ["season", "head"]).drop("head")
    return (
        profiles.join(by_profile, ["season", "profile"])
        .selectExpr("season", "player_id", f"posexplode(slice(filter(found, f -> f.other_id <> player_id), 1, {neighbours})) AS (place, f)")
        .selectExpr("season", "player_id", "place + 1 AS rank", "f.other_id", "f.distance")
    )
