"""Lookup keys from feed names and roster matching (names made up for the tests)."""

from __future__ import annotations

from courtside import schemas
from courtside.functions.names import rebuild_full_name, split_player_name
from courtside.operators.resolve import resolve_player_id, resolve_player_id_fallback


def keys(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "player_name string")
    first, last = split_player_name("player_name")
    return [tuple(r) for r in df.select(first, last).collect()]


def test_split_player_name(spark):
    got = keys(spark, ["Bell Jr., Bo", "Van Cole, Cy", "NoComma", "Eck,", "Nöko, Ello"])
    assert got == [("Bo", "Bell"), ("Cy", "Van"), (None, None), (None, "Eck"), ("Ello", "Nöko")]


def test_rebuild_full_name(spark):
    df = spark.createDataFrame([("Bell, Bo Jr., Aaa.",), ("Van Cole, Cy",), ("Dunn, Di A B",)], "n string")
    full, first, last = rebuild_full_name("n")
    got = [tuple(r) for r in df.select(full, first, last).collect()]
    assert got == [("Bo Bell Jr.", "Bo", "Bell"), ("Cy Van Cole", "Cy", "Van Cole"), ("Di A B Dunn", "Di", "Dunn")]


ROSTER = [
    (7, "Bo Bell", "Bo", "Bell", True),
    (5, "Bo Bell", "Bo", "Bell", True),        # namesake: the smaller id wins
    (9, "Ello Noko", "ELLO", "Noko", True),    # case and accents differ from the feed
    (11, "Cy Van Cole", "Cy", "Van Cole", True),
    (12, "Di Dunn", "Di", "Dunn ", True),      # trailing space: no match
    (13, "Ed Eck", "Ed", "Eck", False),        # inactive
]


def roster(spark):
    return spark.createDataFrame(ROSTER, schemas.ACTIVE_PLAYERS)


def test_resolve_player_id(spark):
    names = ["Bell Jr., Bo", "Nöko, Ello", "Van Cole, Cy", "Dunn, Di", "Eck, Ed", "Bell, Bo"]
    lines = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "line_no int, player_name string")
    got = {r["player_name"]: r["player_id"] for r in resolve_player_id(lines, roster(spark)).collect()}
    assert got == {"Bell Jr., Bo": 5, "Nöko, Ello": 9, "Van Cole, Cy": -1, "Dunn, Di": -1,
                   "Eck, Ed": -1, "Bell, Bo": 5}
    assert resolve_player_id(lines, roster(spark)).count() == len(names)


def test_resolve_fallback(spark):
    names = ["Van Cole, Cy", "Bell, Bo Jr., Aaa.", "Nöko, Ello", "Zed, Zo"]
    rows = spark.createDataFrame([(n,) for n in names], "name_team string")
    got = {r["name_team"]: r["player_id"] for r in resolve_player_id_fallback(rows, roster(spark)).collect()}
    # Full name first, then first name plus whole surname.
    assert got == {"Van Cole, Cy": 11, "Bell, Bo Jr., Aaa.": 5, "Nöko, Ello": 9, "Zed, Zo": -1}
