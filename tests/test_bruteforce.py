"""Queries without a SQL statement, checked against brute-force Python versions."""

from __future__ import annotations

import math
import tempfile
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions.boxscore import LINE_KEY_SQL
from courtside.operators.tables import AppendOnlyTable
from courtside.plans import box_queries, ingest, report_queries
from courtside.sources.tables import read_table, table_path


def test_game_score_percentiles_ranks(spark, mid_dir):
    got = {(r["season"], r["position"]): r for r in
           box_queries.approx_game_score_percentiles(spark, mid_dir).collect()}
    lines = box_queries._line_metrics(spark, mid_dir).filter("mp > 0 AND game_score IS NOT NULL")
    groups = {}
    for r in lines.select("season", "position", "game_score").collect():
        groups.setdefault((r["season"], r["position"]), []).append(r["game_score"])
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k]["n_lines"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0), (k, col)


def fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).casefold()


def test_resolve_player_id_matches_python_fold(spark, mid_dir):
    roster = read_table(spark, mid_dir, "active_players").filter("is_active").collect()
    index = {}
    for r in roster:
        key = (fold(r["first_name"]), fold(r["last_name"]))
        index[key] = min(index.get(key, r["id"]), r["id"])
    for r in report_queries.resolve_player_id(spark, mid_dir).collect():
        want = -1
        if r["first_key"] is not None and r["last_key"] is not None:
            want = index.get((fold(r["first_key"]), fold(r["last_key"])), -1)
        assert r["player_id"] == want, r


def test_nightly_load_laws(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    box = AppendOnlyTable(spark, schemas.BOX_SCORES, appended=f"{run}/appended",
                          base=table_path(small_dir, "box_scores"))
    reports = read_table(spark, small_dir, "report_files")
    roster = read_table(spark, small_dir, "active_players")
    first = ingest.ingest_nightly(reports, roster, box, ingest.NightlyOutputs(f"{run}/r1", f"{run}/u1"))
    second = ingest.ingest_nightly(reports, roster, box, ingest.NightlyOutputs(f"{run}/r2", f"{run}/u2"))
    assert first.added > 0 and second.added == 0
    ids = [r[0] for r in box.read().select("line_id").collect()]
    assert None not in ids and len(ids) == len(set(ids))
    out = ingest.stored_box_output(box.read())
    stored = read_table(spark, small_dir, "box_scores")
    # One row per line key, every stored key kept with its first stored row.
    keys = out.selectExpr(*LINE_KEY_SQL)
    assert keys.count() == keys.distinct().count()
    first_stored = box_queries.player_lines(stored).select(*ingest.BOX_OUTPUT)
    assert first_stored.exceptAll(out).count() == 0
    assert out.count() == first_stored.count() + first.added


def test_load_counts_add_up(spark, small_dir):
    [r] = report_queries.load_counts(spark, small_dir).collect()
    stored = duckdb.sql(f"SELECT count(*) FROM '{table_path(small_dir, 'box_scores')}'").fetchall()[0][0]
    assert r["rows_before"] == stored and r["added"] == r["rows_after"] - r["rows_before"] > 0


def test_snapshots_hold_only_latest_files(spark, small_dir):
    snap = report_queries.snapshot_replace(spark, small_dir).collect()
    latest = dict(duckdb.sql(
        f"SELECT feed, arg_max(file_id, (landed_at, file_id)) FROM "
        f"'{table_path(small_dir, 'report_files')}' WHERE report_kind = 'cumulative' GROUP BY feed"
    ).fetchall())
    assert snap and all(r["file_id"] == latest[r["feed"]] for r in snap)
    cum = report_queries.ingest_cumulative(spark, small_dir)
    n = {(r["feed"], r["phase"]): r["n_rows"] for r in snap}
    got = {(r["feed"], r["phase"]): r["count"] for r in cum.groupBy("feed", "phase").count().collect()}
    assert n == got


@pytest.mark.parametrize("query", ["accrued_stats", "ingest_cumulative"])
def test_snapshot_keys_unique(spark, small_dir, query):
    df = getattr(report_queries, query)(spark, small_dir)
    key = (["feed", "phase", "team", "player_id", "scope"] if query == "accrued_stats"
           else ["feed", "phase", "team", "player_name", "scope"])
    assert df.count() == df.select(*key).distinct().count()
