"""Small box-score frames built in tests (all names and numbers are made up)."""

from __future__ import annotations

import datetime as dt

from courtside import schemas

SHORT_ORDER = ["mp", "fg", "fga", "fg3", "fg3a", "ft", "fta", "orb", "drb", "ast", "pf", "stl", "tov", "blk", "pts"]


def box_row(line_id, date, team, opp, name, player_id, stats: dict, phase="regular", season=2022,
            games_played=1, source="L0000/nightly_x.txt", loaded_at=None):
    s = {k: stats.get(k) for k in SHORT_ORDER}
    trb = None if s["orb"] is None or s["drb"] is None else s["orb"] + s["drb"]
    row = {
        "line_id": line_id, "game_date": date, "team": team, "opponent": opp, "player_name": name,
        "position": "G", "games_played": games_played, "minutes_played": s["mp"],
        "field_goals": s["fg"], "field_goal_attempts": s["fga"], "three_point_field_goals": s["fg3"],
        "three_point_field_goal_attempts": s["fg3a"], "free_throws": s["ft"],
        "free_throw_attempts": s["fta"], "offensive_rebounds": s["orb"],
        "defensive_rebounds": s["drb"], "total_rebounds": trb, "assists": s["ast"],
        "personal_fouls": s["pf"], "disqualifications": 0, "steals": s["stl"],
        "turnovers": s["tov"], "blocks": s["blk"], "points_scored": s["pts"],
        "player_id": player_id, "phase": phase, "season": season, "source_file": source,
        "loaded_at": loaded_at or dt.datetime(2023, 4, 2, 4, 0, 0),
    }
    return tuple(row[f.name] for f in schemas.BOX_SCORES.fields)


def box_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.BOX_SCORES)


# A made-up game: AAA against BBB on 2023-04-01, with a triple-double, an
# 0-for-2 free-throw line, a player without minutes and one without shots.
WORKED_DATE = dt.date(2023, 4, 1)
WORKED_LINES = [
    ("AAA", "Ames, Al", [48, 8, 15, 2, 6, 5, 6, 2, 9, 10, 3, 1, 4, 1, 27]),
    ("AAA", "Bell Jr., Bo", [48, 5, 9, 1, 4, 0, 2, 1, 4, 3, 2, 2, 2, 0, 13]),
    ("AAA", "Van Cole, Cy", [48, 1, 8, 3, 7, 0, 0, 0, 3, 5, 4, 1, 1, 0, 11]),
    ("AAA", "Dunn, Di", [48, 7, 11, 0, 0, 4, 7, 5, 8, 1, 5, 0, 3, 3, 18]),
    ("AAA", "Eck, Ed", [48, 4, 7, 2, 5, 2, 2, 2, 6, 4, 1, 1, 0, 1, 16]),
    ("AAA", "Fox, Fy", [0] * 15),
    ("BBB", "Gale, Gus", [48, 9, 17, 3, 8, 6, 7, 1, 5, 7, 2, 2, 3, 0, 33]),
    ("BBB", "Hart, Hal", [48, 4, 10, 2, 5, 1, 2, 2, 7, 2, 3, 1, 2, 1, 15]),
    ("BBB", "Ives, Io", [48, 6, 10, 0, 1, 3, 4, 4, 10, 2, 4, 0, 2, 2, 15]),
    ("BBB", "Judd, Jo", [48, 3, 6, 1, 4, 2, 2, 1, 4, 6, 2, 1, 1, 0, 11]),
    ("BBB", "Kerr, Kit", [48, 0, 0, 0, 0, 0, 0, 1, 5, 3, 3, 1, 2, 1, 0]),
]


def worked_game(spark):
    rows = []
    for i, (team, name, stats) in enumerate(WORKED_LINES):
        opp = "BBB" if team == "AAA" else "AAA"
        rows.append(box_row(i + 1, WORKED_DATE, team, opp, name, 100 + i, dict(zip(SHORT_ORDER, stats))))
    return box_frame(spark, rows)
