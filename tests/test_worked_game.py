"""Every metric on a hand-checked game (values computed from the formulas)."""

from __future__ import annotations

import math

import pytest

from courtside.operators import metrics
from courtside.plans.advanced import GameFrames, advanced_player_stats
from tests.builders import worked_game

TEAM_EXPECTED = {
    # team: team_poss, opp_poss, game_poss, def_poss, team_def_rating
    "AAA": (78.6220, 68.8515, 73.7367, 37.0098, 199.95),
    "BBB": (68.8515, 78.6220, 73.7367, 33.9377, 250.46),
}

PLAYER_EXPECTED = {
    # name: stops, stop_pct, def_rating, game_score, usage_rate, eff_fg_pct, off_rating
    "Ames, Al": (8.0709, 0.2181, 194.2365, 23.50, 30.89, 0.43, 114.53),
    "Bell Jr., Bo": (7.1925, 0.1943, 195.2770, 8.70, 17.75, 0.42, 95.47),
    "Van Cole, Cy": (5.9633, 0.1611, 196.7331, 4.90, 17.88, 0.17, 85.87),
    "Dunn, Di": (7.9544, 0.2149, 194.3745, 15.60, 19.09, 0.64, 113.93),
    "Eck, Ed": (7.2553, 0.1960, 195.2027, 17.30, 14.39, 0.42, 140.10),
    "Fox, Fy": (0.0, 0.0, 203.7967, 0.00, None, 0.00, 0.00),
    "Gale, Gus": (8.2464, 0.2430, 233.4051, 25.20, 40.05, 0.42, 115.51),
    "Hart, Hal": (8.3940, 0.2473, 233.2153, 9.90, 23.04, 0.33, 91.97),
    "Ives, Io": (8.8175, 0.2598, 232.6706, 14.30, 19.02, 0.55, 114.94),
    "Judd, Jo": (6.9704, 0.2054, 235.0460, 10.90, 15.31, 0.35, 114.95),
    "Kerr, Kit": (7.8419, 0.2311, 233.9252, 2.80, 2.58, 0.00, 74.29),
}


def close(a, b, tol):
    if b is None:
        return a is None
    return a is not None and math.isclose(a, b, abs_tol=tol)


def test_team_terms(spark):
    frames = GameFrames.from_box_scores(worked_game(spark))
    rows = {r["team"]: r for r in frames.team_terms().collect()}
    for team, (tp, op, gp, dp, tdr) in TEAM_EXPECTED.items():
        r = rows[team]
        assert close(r["team_poss"], tp, 1e-4)
        assert close(r["opp_poss"], op, 1e-4)
        assert close(r["game_poss"], gp, 1e-4)
        assert close(r["def_poss"], dp, 1e-4)
        assert r["team_def_rating"] == tdr


def test_advanced_stats_legacy(spark):
    rows = {r["player_name"]: r for r in advanced_player_stats(worked_game(spark)).collect()}
    assert set(rows) == set(PLAYER_EXPECTED)
    for name, (stops, spct, dr, gs, usg, efg, ortg) in PLAYER_EXPECTED.items():
        r = rows[name]
        assert close(r["stops"], stops, 1e-4), name
        assert close(r["stops_pct"], spct, 1e-4), name
        assert close(r["def_rating"], dr, 1e-4), name
        assert r["game_score"] == gs, name
        assert r["usage_rate"] == usg, name
        assert r["eff_fg_pct"] == efg, name
        assert r["off_rating"] == ortg, name


def test_opponent_symmetry(spark):
    frames = GameFrames.from_box_scores(worked_game(spark))
    rows = {r["team"]: r for r in metrics.with_possessions(frames.pairing).collect()}
    assert rows["AAA"]["opp_poss"] == pytest.approx(rows["BBB"]["team_poss"])
    assert rows["AAA"]["game_poss"] == pytest.approx(rows["BBB"]["game_poss"])


def test_standard_variant_changes_only_its_terms(spark):
    ref = {r["player_name"]: r for r in advanced_player_stats(worked_game(spark)).collect()}
    std = {
        r["player_name"]: r
        for r in advanced_player_stats(worked_game(spark), metrics.STANDARD).collect()
    }
    for name in ref:
        assert ref[name]["game_score"] == std[name]["game_score"]
        assert ref[name]["usage_rate"] == std[name]["usage_rate"]
    # Standard defence rests on game possessions, so team ratings drop.
    assert std["Ames, Al"]["team_def_rating"] < ref["Ames, Al"]["team_def_rating"]
    # A player without minutes has no standard stop rate.
    assert std["Fox, Fy"]["stops_pct"] is None
    # Standard eFG% counts every make: Van Cole made 1 two and 3 threes of 15.
    assert std["Van Cole, Cy"]["eff_fg_pct"] == round((4 + 1.5) / 15, 2)


def test_field_goals_including_threes(spark):
    """A feed whose field goals already count threes: makes and attempts are fg and fga."""
    box = worked_game(spark)
    twos_only = GameFrames.from_box_scores(box)
    with_threes = GameFrames.from_box_scores(box, fg_includes_threes=True)
    t1 = {r["team"]: r for r in twos_only.team_totals.collect()}
    t2 = {r["team"]: r for r in with_threes.team_totals.collect()}
    assert t1["AAA"]["made"] == 25 + 8 and t2["AAA"]["made"] == 25
    assert t1["AAA"]["att"] == 50 + 22 and t2["AAA"]["att"] == 50
