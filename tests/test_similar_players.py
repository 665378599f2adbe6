"""Similar players against distances of all pairs (profiles are made up)."""

from __future__ import annotations

import math
import random

from courtside.operators import similar


def nearest(rows, neighbours):
    found = []
    for season, player, profile in rows:
        others = sorted((math.dist(profile, p), other) for s, other, p in rows if s == season and other != player)
        found += [(season, player, rank, other, distance) for rank, (distance, other) in enumerate(others[:neighbours], 1)]
    return found


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "SEARCHES_A_TASK", 7)
    rng = random.Random(5)
    rows = [(2020, k, [rng.gauss(0, 1) for _ in range(6)]) for k in range(400)]
    rows += [(2020, 1000 + k, [0.5] * 6) for k in range(150)]  # a large group of equal players
    rows += [(2021, k, [float(k), 0.0, 0.0, 0.0, 0.0, 0.0]) for k in range(4)]  # fewer than five others
    rows += [(2022, 7, [0.0] * 6)]
    profiles = spark.createDataFrame(rows, "season int, player_id long, profile array<double>")
    found = sorted(tuple(r) for r in similar.similar_players(profiles).collect())
    expected = sorted(nearest(rows, 5))
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert all(abs(a[4] - b[4]) < 1e-9 for a, b in zip(found, expected))


def test_stats_without_spread_count_as_zero(spark):
    columns = "season int, phase string, player_id long, games long, minutes long, " + ", ".join(f"{p} long" for p in similar.PRODUCTION)
    rows = [(2020, "regular", k, 12, 300, 100 * k, 30, 30, 30, 30, 30) for k in (1, 3)]
    rows += [(2020, "regular", 5, 9, 300, 1, 1, 1, 1, 1, 1), (2020, "playoffs", 6, 12, 300, 1, 1, 1, 1, 1, 1), (2020, "regular", -1, 99, 300, 1, 1, 1, 1, 1, 1)]
    found = similar.production_profiles(spark.createDataFrame(rows, columns)).orderBy("player_id").collect()
    assert [(r.player_id, [round(v, 9) for v in r.profile]) for r in found] == [(1, [-1, 0, 0, 0, 0, 0]), (3, [1, 0, 0, 0, 0, 0])]
