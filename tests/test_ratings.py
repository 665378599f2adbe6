"""Power ratings, standings and rest days on small made-up leagues."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from courtside.operators import seasons
from courtside.operators.games import both_sides, team_game_totals
from courtside.operators.lines import player_lines
from tests.builders import box_frame, box_row

DAY = dt.date(2023, 1, 1)


def played(spark, results, season=2022):
    """Both sides of games given as (day, team, opponent, points, opponent's points)."""
    rows = [(season, DAY + dt.timedelta(d), "regular", *side) for d, a, b, x, y in results for side in ((a, b, x, y), (b, a, y, x))]
    return spark.createDataFrame(rows, "season int, game_date date, phase string, team string, opponent string, pts long, opp_pts long")


def dense_ratings(results):
    """Least squares over all games, with the average of each group of linked teams at 0."""
    teams = sorted({t for _, a, b, *_ in results for t in (a, b)})
    place, group = {t: k for k, t in enumerate(teams)}, {t: t for t in teams}
    system, diff = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    for _, a, b, x, y in results:
        for one, other, margin in ((a, b, x - y), (b, a, y - x)):
            system[place[one], place[one]] += 1
            system[place[one], place[other]] -= 1
            diff[place[one]] += margin
        old, new = group[a], group[b]
        group = {t: new if g == old else g for t, g in group.items()}
    for name in set(group.values()):
        row = np.array([float(group[t] == name) for t in teams])
        system = np.vstack((system, row))
        diff = np.append(diff, 0)
    return dict(zip(teams, np.linalg.lstsq(system, diff, rcond=None)[0]))


def test_standings_worked_by_hand(spark):
    results = [
        (0, "AA", "BB", 90, 80), (1, "AA", "CC", 90, 80), (2, "AA", "DD", 70, 80),  # a streak broken on the last day
        (3, "BB", "CC", 85, 85), (4, "BB", "DD", 99, 89), (5, "CC", "EE", 95, 85), (6, "DD", "EE", 80, 90),
    ]
    leagues = spark.createDataFrame([(2022, t * 2, "L1" if t < "E" else "L2") for t in "ABCDE"], "season int, team string, league string")
    found = {r.team: r for r in seasons.season_standings(played(spark, results), leagues).collect()}
    records = {t: (r["rank"], r.wins, r.losses, r.ties, r.pts_diff, r.streak) for t, r in found.items()}
    assert records == {
        "AA": (1, 2, 1, 0, 10, -1), "BB": (2, 1, 1, 1, 0, 1), "CC": (2, 1, 1, 1, 0, 1), "DD": (4, 1, 2, 0, -10, -2), "EE": (1, 1, 1, 0, 0, 1),
    }
    assert found["BB"].win_pct == 0.5


def test_a_game_needs_both_teams(spark):
    stats = {"mp": 40, "pts": 10}
    rows = [
        box_row(1, DAY, "AA", "BB", "A, A", 1, stats), box_row(2, DAY, "BB", "AA", "B, B", 2, {"mp": 40, "pts": 7}),
        box_row(3, DAY, "CC", "AA", "C, C", 3, stats), box_row(4, DAY, "DD", "DD", "D, D", 4, stats),
        box_row(5, DAY + dt.timedelta(2), "AA", "ZZ", "A, A", 1, stats), box_row(6, DAY + dt.timedelta(9), "AA", "BB", "A, A", 1, stats),
    ]
    totals = team_game_totals(player_lines(box_frame(spark, rows)))
    assert sorted((r.team, r.pts, r.opp_pts) for r in both_sides(totals).collect()) == [("AA", 10, 7), ("BB", 7, 10)]
    rest = {(r.team, r.game_date.day): r.rest_days for r in seasons.rest_days(totals).collect() if r.team == "AA"}
    assert rest == {("AA", 1): None, ("AA", 3): 2, ("AA", 10): 7}  # the one-sided game counts as played
