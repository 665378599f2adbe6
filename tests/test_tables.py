"""Keyed-table maintenance: idempotent appends, updates that never insert (made-up lines)."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions.boxscore import line_key_columns
from courtside.operators import tables
from courtside.operators.lines import player_lines
from courtside.plans import box_queries
from tests.builders import SHORT_ORDER, box_frame, box_row

D1, D2 = dt.date(2023, 4, 1), dt.date(2023, 4, 2)


def stats(pts):
    return dict(zip(SHORT_ORDER, [30, 5, 8, 1, 3, 2, 2, 1, 4, 5, 2, 1, 2, 0, pts]))


def test_player_lines_keep_first_load_and_split_unmatched(spark):
    rows = [
        box_row(1, D1, "AAA", "BBB", "Ames, Al", 10, stats(20)),
        box_row(2, D1, "AAA", "BBB", "Ames, Al", 10, stats(22)),      # a later correction
        box_row(3, D1, "AAA", "BBB", "Unknown, Uno", -1, stats(5)),
        box_row(4, D1, "AAA", "BBB", "Unknown, Dos", -1, stats(6)),   # another unmatched player
        box_row(5, D1, "AAA", "BBB", "Unknown, Uno", -1, stats(7)),   # a repeat of line 3
    ]
    got = sorted(r["line_id"] for r in player_lines(box_frame(spark, rows)).collect())
    assert got == [1, 3, 4]


def test_insert_ignore_is_idempotent(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = tables.AppendOnlyTable(spark, schemas.BOX_SCORES, appended=f"{run}/t")
    table.append(box_frame(spark, [box_row(1, D1, "AAA", "BBB", "Ames, Al", 10, stats(20))]))
    batch = box_frame(spark, [
        box_row(2, D1, "AAA", "BBB", "Ames, Al", 10, stats(99)),      # existing key: ignored
        box_row(4, D2, "AAA", "BBB", "Ames, Al", 10, stats(30)),
        box_row(3, D2, "AAA", "BBB", "Ames, Al", 10, stats(31)),      # first of the batch by line_id
    ])
    order = [F.col("line_id")]
    assert tables.insert_ignore(table, batch, line_key_columns(), order) == 1
    assert tables.insert_ignore(table, batch, line_key_columns(), order) == 0
    got = sorted((r["line_id"], r["points_scored"]) for r in table.read().collect())
    assert got == [(1, 20), (3, 31)]


def test_update_by_key_never_inserts(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = box_frame(spark, [
        box_row(1, D1, "AAA", "BBB", "Ames, Al", 10, stats(20)),
        box_row(2, D2, "AAA", "BBB", "Ames, Al", 10, stats(21)),
    ])
    path = f"{run}/target"
    target.write.partitionBy("game_date").parquet(path)
    updates = box_frame(spark, [
        box_row(5, D1, "AAA", "BBB", "Ames, Al", 10, stats(40)),
        box_row(6, D1, "AAA", "BBB", "Ames, Al", 10, stats(41)),      # the latest update applies
        box_row(7, D2, "AAA", "BBB", "Nobody, No", 99, stats(50)),    # unknown key: nothing added
    ])
    n = tables.update_by_key(spark, path, schemas.BOX_SCORES, updates, line_key_columns(),
                             ["points_scored"], ["game_date"], f"{run}/staging",
                             order=[F.col("line_id").desc()])
    assert n == 1
    got = sorted((r["line_id"], r["points_scored"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, 41), (2, 21)]
    unknown = updates.where("player_id = 99")
    assert tables.update_by_key(spark, path, schemas.BOX_SCORES, unknown, line_key_columns(),
                                ["points_scored"], ["game_date"], f"{run}/staging-2") == 0


def test_advanced_stats_without_a_paired_game(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    box_frame(spark, [box_row(1, D1, "AAA", "BBB", "Ames, Al", 10, stats(20))]).write.parquet(f"{run}/box_scores.parquet")
    assert box_queries.advanced_player_stats(spark, run).count() == 0
