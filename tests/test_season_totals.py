"""Season totals of a small made-up league, worked out by hand."""

from __future__ import annotations

import datetime as dt

from courtside import schemas
from courtside.plans import report_queries
from tests.builders import SHORT_ORDER, box_row
from tests.test_reports import nightly_line

LANDED = dt.datetime(2025, 2, 1, 6, 0)


def fixed_width(layout, **values) -> str:
    """A report line with the given fields; other numbers are 0 and other texts blank."""
    cells = []
    for field, width, kind in layout:
        text = str(values.get(field, "" if kind == "string" else 0))
        cells.append(text.ljust(width) if kind == "string" else text.rjust(width))
    return "".join(cells)


def total(name, games, points, ppg):
    return fixed_width(schemas.CUMULATIVE_REGULAR_LAYOUT, scope="ALL", team="AAAA", name_team=name,
                       games_played=games, tot_min=30 * games, tot_pts=points, ppg=ppg)


def tables(spark, folder) -> str:
    roster = [(1, "Al Ames", "Al", "Ames", True), (2, "Bo Bell", "Bo", "Bell", True), (3, "Cy Cole", "Cy", "Cole", True)]
    totals = "\n".join(["TOTALS THRU 01/30/2025", "", "HEADER", total("Ames, Al", 3, 40, 13.3), total("Bell, Bo", 1, 9, 9.0),
                        total("Nobody, Ned", 1, 2, 2.0)])
    nightly = "\n".join(["GAMES 01/30/2025", "", "HEADER", nightly_line(date="01/30/2025"),
                         nightly_line(date="01/30/2025", name="Nobody, Ned"), nightly_line(date="01/31/2025"),
                         nightly_line(date="01/31/2025", name="Nobody, Ned")])
    reports = [(1, "L0000", "cumulative", "L0000/totals.txt", LANDED, totals),
               (2, "L0000", "nightly", "L0000/nightly.txt", LANDED, nightly)]

    def stored(line_id, date, name, player_id, points, season=2024):
        stats = dict.fromkeys(SHORT_ORDER, 0) | {"mp": 30, "pts": points}
        return box_row(line_id, date, "AAAA", "BBBB", name, player_id, stats, season=season)

    box = [
        stored(1, dt.date(2025, 1, 10), "Ames, Al", 1, 11),
        stored(2, dt.date(2025, 1, 10), "Ames, Al", 1, 99),                # loaded again: does not count
        stored(3, dt.date(2024, 3, 1), "Ames, Al", 1, 50, season=2023),   # another season
        stored(4, dt.date(2025, 1, 12), "Cole, Cy", 3, 7),
    ]
    for name, rows in (("active_players", roster), ("report_files", reports), ("box_scores", box)):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_totals_against_a_hand_worked_league(spark, tmp_path):
    root = tables(spark, tmp_path)
    accrued = {r.player_name: (r.player_id, r.games_played, r.minutes, r.pts, r.ppg) for r in report_queries.accrued_stats(spark, root).collect()}
    assert sorted(accrued.values()) == [(1, 3, 90, 40, 13.3), (2, 1, 30, 9, 9.0)]
    snapshot = report_queries.ingest_cumulative(spark, root).collect()
    assert sorted((r.player_id, r.pts) for r in snapshot) == [(-1, 2), (1, 40), (2, 9)]
    # Al's stored 11 points and 15 of 30 January; 31 January is after the totals' last day.
    compared = {r.player_id: tuple(r)[2:] for r in report_queries.reconcile_season_totals(spark, root).collect()}
    assert compared == {
        1: (3, 2, 40, 26, 14, "both"), 2: (1, None, 9, None, None, "feed_only"), 3: (None, 1, None, 7, None, "box_only"),
    }
    unmatched = [tuple(r) for r in report_queries.unmatched_players(spark, root).collect()]
    assert unmatched == [("Nobody, Ned", 2, dt.date(2025, 1, 30), dt.date(2025, 1, 31))]
