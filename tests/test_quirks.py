"""Deliberate behaviours of the stored arithmetic, kept or fixed (made-up lines)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtside.functions.boxscore import double_digit_count, pct, player_game_id
from courtside.operators import metrics
from courtside.plans.advanced import advanced_player_stats
from tests.builders import SHORT_ORDER, box_frame, box_row, worked_game

D = dt.date(2023, 4, 1)


def test_free_throw_percentage_divides_makes_by_attempts(spark):
    df = spark.createDataFrame([(5, 6), (0, 0), (1, 8), (None, 3)], "m int, a int")
    assert [r[0] for r in df.select(pct("m", "a")).collect()] == [0.83, None, 0.12, None]


def test_double_digit_count_is_null_without_categories(spark):
    cols = ["assists", "blocks", "points_scored", "total_rebounds", "steals"]
    rows = [(0, 0, 9, 0, 0), (0, 0, 10, 0, 0), (10, 0, 10, 0, 0), (10, 0, 10, 10, 0), (None, 0, 12, 0, 0)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in cols))
    assert [r[0] for r in df.select(double_digit_count()).collect()] == [None, 1, 2, 3, 1]


def test_unmatched_players_of_one_date_keep_apart(spark):
    rows = [box_row(1, D, "AAA", "BBB", "Uno, Al", -1, {}), box_row(2, D, "AAA", "BBB", "Dos, Bo", -1, {}),
            box_row(3, D, "AAA", "BBB", "Ames, Al", 42, {})]
    ids = [r[0] for r in box_frame(spark, rows).select(player_game_id()).collect()]
    assert ids == ["20230401-1:AAA:Uno, Al", "20230401-1:AAA:Dos, Bo", "2023040142"]


def _game_with(spark, line_aaa, line_bbb):
    rows = [box_row(1, D, "AAA", "BBB", "Ames, Al", 1, dict(zip(SHORT_ORDER, line_aaa))),
            box_row(2, D, "BBB", "AAA", "Bell, Bo", 2, dict(zip(SHORT_ORDER, line_bbb)))]
    return box_frame(spark, rows)


def test_zero_for_n_free_throws(spark):
    # Ames goes 0 for 4 at the line: no possession in the stored formula, some in the published one.
    box = _game_with(spark, [40, 5, 10, 1, 3, 0, 4, 2, 6, 3, 2, 1, 2, 0, 13],
                     [40, 6, 12, 2, 4, 3, 4, 1, 5, 2, 3, 1, 3, 1, 21])
    ref = metrics.with_player_terms(_context(box, metrics.LEGACY), metrics.LEGACY)
    std = metrics.with_player_terms(_context(box, metrics.STANDARD), metrics.STANDARD)
    r = ref.filter("player_name = 'Ames, Al'").first()
    s = std.filter("player_name = 'Ames, Al'").first()
    assert r["ftx_poss"] == 0.0
    assert abs(s["ftx_poss"] - 0.4 * 4) < 1e-12


def _context(box, variant):
    from courtside.plans.advanced import GameFrames

    return GameFrames.from_box_scores(box).context(variant)


def test_team_without_free_throw_attempts(spark):
    # AAA takes no free throws: its offensive ratings are 0, BBB's defensive rating is NULL.
    box = _game_with(spark, [40, 5, 10, 1, 3, 0, 0, 2, 6, 3, 2, 1, 2, 0, 13],
                     [40, 6, 12, 2, 4, 3, 4, 1, 5, 2, 3, 1, 3, 1, 21])
    rows = {r["team"]: r for r in advanced_player_stats(box).collect()}
    assert rows["AAA"]["off_rating"] == 0.0
    assert rows["BBB"]["def_rating"] is None and rows["BBB"]["stops"] is None


def test_one_sided_game_has_no_advanced_rows(spark):
    box = box_frame(spark, [box_row(1, D, "AAA", "BBB", "Ames, Al", 1, dict(zip(SHORT_ORDER, [30] + [1] * 14)))])
    assert advanced_player_stats(box).count() == 0
    assert advanced_player_stats(worked_game(spark)).filter(F.col("team") == "AAA").count() == 6
