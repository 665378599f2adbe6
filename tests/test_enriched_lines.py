"""Stored lines with derived stats (all lines are made up)."""

from __future__ import annotations

import datetime as dt

from courtside import schemas
from courtside.plans import ingest
from courtside.workspace import new_run_dir
from tests.builders import box_frame, box_row

DAY = dt.date(2023, 1, 1)


def test_lines_are_stored_once_with_their_rates(spark):
    path = f"{new_run_dir(spark, 'test')}/lines"
    stats = {"mp": 30, "fg": 5, "fga": 10, "fg3": 1, "fg3a": 3, "ft": 0, "fta": 0, "orb": 4, "drb": 7, "ast": 10, "stl": 1, "tov": 4, "blk": 0, "pts": 13}
    rows = [
        box_row(1, DAY, "AA", "BB", "A, A", 1, stats), box_row(2, DAY, "AA", "BB", "A, A", 1, stats | {"pts": 99}),
        box_row(3, DAY, "AA", "BB", "New, N", -1, {}), box_row(4, DAY + dt.timedelta(1), "AA", "CC", "A, A", 1, stats | {"tov": 0}),
    ]

    def stored():
        return sorted(spark.read.schema(schemas.ENRICHED_LINES).parquet(path).select(*schemas.ENRICHED_LINES.names).collect())

    ingest.write_enriched_lines(box_frame(spark, rows), path)
    first = stored()
    rates = {r.id: (r.points_scored, r.field_goal_percentage, r.three_point_percentage, r.free_throw_percentage, r.assist_to_turnover, r.dbl_trpl_double) for r in first}
    assert rates == {
        "202301011": (13, 0.5, 0.33, None, 2.5, 3),
        "20230101-1:AA:New, N": (None,) * 6,
        "202301021": (13, 0.5, 0.33, None, None, 3),
    }
    ingest.write_enriched_lines(box_frame(spark, rows[:3]), path)  # one date again: nothing changes, the other date stays
    assert stored() == first
