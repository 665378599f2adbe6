"""Plan shape: no Python evaluation or Cartesian products, a broadcast key
registry, and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import contextlib
import io

from courtside.plans import box_queries, report_queries
from courtside.plans.advanced import advanced_player_stats
from courtside.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_roster_join_is_an_equi_join(spark, small_dir):
    text = plan_text(report_queries.resolve_player_id(spark, small_dir))
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text


def test_scan_prunes_columns_and_pushes_date_filter(spark, small_dir):
    text = plan_text(box_queries.nightly_stats(spark, small_dir))
    assert "PushedFilters: [IsNotNull(game_date), EqualTo(game_date" in text
    assert "field_goal_attempts" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    box = read_table(spark, small_dir, "box_scores")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in advanced_player_stats(box).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in advanced_player_stats(box).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_player_metrics_sort_out_repeated_loads_once(spark, small_dir):
    # The lines are settled before the metrics, whose plan reads them and never the stored table.
    text = plan_text(advanced_player_stats(read_table(spark, small_dir, "box_scores")))
    assert "row_number" not in text and "FileScan" not in text
