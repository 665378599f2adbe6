"""Roster suggestions against all pairs of names (all names are made up)."""

from __future__ import annotations

import itertools
import random

from courtside import schemas
from courtside.operators import suggest
from tests.test_plans import plan_text


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_names_match_all_pairs(spark):
    rng = random.Random(8)
    names = {"", "a", "ab", "ba", "abc", *("".join(rng.choices("abc, ", k=rng.randint(2, 9))) for _ in range(120))}
    half = sorted(names)[::2]
    expected = {(a, b, edits(a, b)) for a, b in itertools.product(half, names) if edits(a, b) <= 2}
    frames = [spark.createDataFrame([(n,) for n in some], "name string") for some in (half, names)]
    found = suggest.close_names(*frames)
    assert {tuple(r) for r in found.select("name", "other", "distance").collect()} == expected


def test_suggestions(spark):
    roster = spark.createDataFrame([
        (1, "José Núñez", "José", "Núñez", True), (2, "Jose Nunes", "Jose", "Nunes", True), (3, "Jo Nunez", "Jo", "Nunez", False),
        (9, "Ann  Lee Smith ", "Ann", "Lee Smith", False), (8, "Ann Lee Smith", "Ann", "Lee Smith", False),
        (7, "Bartholomew Featherstonehaugh", "Bartholomew", "Featherstonehaugh", True), (6, "Solo", "Solo", "", True),
    ], schemas.ACTIVE_PLAYERS)
    missing = spark.createDataFrame(
        [("NUNEZ, JOSE", 3), ("Lee Smith,  Anne", 2), ("Featherstonehaugh, Barthol", 1), ("Nobody, Such", 5)],
        "player_name string, n_lines long",
    )
    found = {r.player_name: tuple(r)[1:] for r in suggest.roster_suggestions(missing, roster).collect()}
    assert found == {
        "NUNEZ, JOSE": (3, 1, "José Núñez", True, 0, 3),
        "Lee Smith,  Anne": (2, 8, "Ann Lee Smith", False, 1, 2),
        "Featherstonehaugh, Barthol": (1, 7, "Bartholomew Featherstonehaugh", True, 1, 1),
        "Nobody, Such": (5, None, None, None, None, 0),
    }


def test_removals_are_not_broadcast(spark):
    names = spark.createDataFrame([("smith, ann",), ("smith, anne",)], "name string")
    plan = plan_text(suggest.close_names(names, names))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
