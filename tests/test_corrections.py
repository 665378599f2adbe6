"""Corrections of stats against a full recomputation of both versions (all lines are made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from courtside.plans import corrections
from courtside.plans.advanced import GameFrames
from tests.builders import SHORT_ORDER, box_frame, box_row

DAY = dt.date(2023, 4, 1)


def line(rng, line_id, day, team, opponent, player, hour):
    made = {k: rng.randint(0, 9) for k in SHORT_ORDER} | {"mp": 40, "fga": 15, "fg3a": 12, "fta": 10}
    at = dt.datetime.combine(day + dt.timedelta(1), dt.time(hour))
    return box_row(line_id, day, team, opponent, f"P{player}, Q", player, made, loaded_at=at)


@pytest.fixture(scope="module")
def stored():
    rng, rows = random.Random(2), []
    for day in (DAY, DAY + dt.timedelta(1)):
        for a, b in (("AA", "BB"), ("CC", "DD"), ("EE", "FF")):
            for k in range(3):
                rows.append(line(rng, len(rows) + 1, day, a, b, ord(a[0]) * 10 + k, 3))
                rows.append(line(rng, len(rows) + 1, day, b, a, ord(b[0]) * 10 + k, 3))
    again = rows[0]
    rows.append(line(rng, 900, DAY, "AA", "BB", 650, 9))  # a corrected load of the first line
    rows.append((901, *again[1:-1], dt.datetime(2023, 4, 1)))  # an old copy that arrives late counts as old
    return rows


def landed(spark, rows):
    """Box-score rows as parsed lines of a landed file."""
    return box_frame(spark, rows).selectExpr("*", "loaded_at AS landed_at", "line_id AS file_id", "0 AS page_no", "0 AS line_no")


def recomputed(spark, stored, parsed, version):
    lines = corrections.line_versions(box_frame(spark, stored), parsed).select(f"{version}.*")
    return {r.id: r for r in GameFrames.from_lines(lines).player_metrics().collect()}


def test_matches_a_full_recomputation(spark, stored):
    rng = random.Random(5)
    moved = line(rng, 1, DAY, "EE", "ZZ", 690, 20)  # now names another opponent, so it has no ratings any more
    parsed = landed(spark, [moved, line(rng, 2, DAY + dt.timedelta(1), "CC", "DD", 671, 1)])  # the second is older than the stored row
    old, new = (recomputed(spark, stored, parsed, v) for v in ("published", "latest"))
    expected = {}
    for key in old.keys() | new.keys():
        pair = [[r[key][m] if key in r else None for m in corrections.METRICS.values()] for r in (old, new)]
        if (key in old) != (key in new) or any(x != pytest.approx(y, abs=1e-6) for x, y in zip(*pair)):
            expected[key] = pair
    found = {r.id: [[r[f"{side}_{m}"] for m in corrections.METRICS] for side in ("old", "new")]
             for r in corrections.stat_corrections(box_frame(spark, stored), parsed).collect()}
    assert found.keys() == expected.keys()
    for key, pair in expected.items():
        for mine, theirs in zip(found[key], pair):
            assert mine == pytest.approx(theirs, abs=1e-6)
    teams = {key[8:] for key in found}
    assert {"650", "660"} <= teams and not any(t.startswith("67") for t in teams)  # team mates and opponents, but no other game


def test_sending_the_latest_version_again_changes_nothing(spark, stored):
    box, none = box_frame(spark, stored), landed(spark, [])
    first = sorted(corrections.stat_corrections(box, none).collect())
    again = landed(spark, [r for r in stored if r[0] == 900]).withColumn("landed_at", corrections.F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz"))
    assert first and sorted(corrections.stat_corrections(box, again).collect()) == first


def test_no_corrections(spark, stored):
    box = box_frame(spark, [r for r in stored if r[0] < 900])
    assert corrections.stat_corrections(box, landed(spark, [])).count() == 0
