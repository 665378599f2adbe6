"""Report pages, phases, lines and fixed-width parsing, on made-up report text."""

from __future__ import annotations

import datetime as dt

from courtside import schemas
from courtside.sources import reports as rp


def nightly_line(date="04/01/2023", team="AAAA", opp="BBBB", name="Ames, Al", pos="G",
                 stats=(1, 30, 5, 8, 1, 3, 2, 2, 1, 4, 5, 6, 2, 0, 1, 2, 0, 15)) -> str:
    values = [date, team, opp, name, pos, *stats]
    out = []
    for (field, width, kind), v in zip(schemas.NIGHTLY_LAYOUT, values):
        text = str(v)
        out.append(text.rjust(width) if kind == "int" else text.ljust(width))
    return "".join(out)


HEADER = "DATE       TM  OPP PLAYER                   POS    GPMIN   FG FGA"


def report(*pages: str) -> str:
    return "\n\n\n\n".join(pages)


def frame(spark, content, kind="nightly", file_id=1):
    return spark.createDataFrame(
        [(file_id, "L0000", kind, f"L0000/{kind}_x.txt", dt.datetime(2023, 4, 2, 1, 0), content)],
        schemas.REPORT_FILES,
    )


def test_layout_width_matches_feed():
    assert len(nightly_line()) == 121


def test_pages_phase_and_lines(spark):
    regular = "\n".join(["L0000 PLAYER GAME TOTALS 04/01/2023", "", HEADER, nightly_line(), nightly_line(name="Bell Jr., Bo")])
    playoff = "\n".join(["PLAYOFFS / INCLUDES GAMES OF 04/19/2023 THRU 04/19/2023", "", HEADER, nightly_line(name="Cole, Cy")])
    content = report(regular, "   ", playoff)
    pages = {r["page_no"]: r for r in rp.report_pages(frame(spark, content)).collect()}
    assert sorted(pages) == [0, 2]          # the blank page keeps its number out
    assert pages[0]["phase"] == "regular" and pages[2]["phase"] == "playoffs"
    lines = rp.report_lines(frame(spark, content)).collect()
    assert [(r["page_no"], r["phase"]) for r in lines] == [(0, "regular"), (0, "regular"), (2, "playoffs")]
    assert all(len(r["line"]) == 121 for r in lines)


def test_two_leading_newlines_mean_playoffs(spark):
    page = "\n\nHEADER\n" + nightly_line()
    [r] = rp.report_pages(frame(spark, page)).collect()
    assert r["phase"] == "playoffs"


def test_rejects_with_reasons(spark):
    rows = [
        nightly_line(),
        nightly_line(name="NoComma Al"),
        nightly_line(date="13/45/2023"),
        nightly_line(stats=(1, 30, "--", 8, 1, 3, 2, 2, 1, 4, 5, 6, 2, 0, 1, 2, 0, 15)),
    ]
    # A stray blank line glues the next two data lines into one long line.
    page = "\n".join(["TITLE", "", HEADER, *rows, nightly_line(), "", nightly_line(name="Glue, Gus"),
                      nightly_line()])
    parsed = rp.parsed_nightly(frame(spark, page)).collect()
    reasons = [r["reject_reason"] for r in parsed]
    assert reasons == [None, "no_comma", "bad_date", "bad_number", "too_long", None]
    good = parsed[0]
    assert good["game_date"] == dt.date(2023, 4, 1)
    assert good["player_name"] == "Ames, Al" and good["points_scored"] == 15


def test_kept_and_rejected_cover_all_lines(spark):
    page = "\n".join(["TITLE", "", HEADER, nightly_line(), nightly_line(name="x"), nightly_line()])
    df = frame(spark, page)
    kept, rejected = rp.split_parsed(rp.parsed_nightly(df))
    assert kept.count() + rejected.count() == rp.nightly_lines(df).count() == 3


def test_empty_fields_are_null(spark):
    line = nightly_line(pos="", stats=(1, 30, 5, 8, 1, 3, 2, 2, 1, 4, 5, 6, 2, 0, 1, 2, "", 15))
    [r] = rp.parsed_nightly(frame(spark, "TITLE\n\nH\n" + line)).collect()
    assert r["reject_reason"] is None and r["position"] is None and r["blocks"] is None


def test_drop_first_line(spark):
    df = spark.createDataFrame([("BACKFILL x\nA\nB",)], "content string")
    assert df.select(rp.drop_first_line("content")).first()[0] == "A\nB"


def test_scan_landed_text_files(spark):
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {"a.txt": report("TITLE\n\nH\n" + nightly_line()), "b.txt": "TITLE\n\nH\n" + nightly_line()}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    scanned = rp.scan_report_texts(spark, folder, "L0000", "nightly").collect()
    assert sorted(r["content"] for r in scanned) == sorted(texts.values())
    assert len({r["file_id"] for r in scanned}) == 2
    parsed = rp.parsed_nightly(rp.scan_report_texts(spark, folder, "L0000", "nightly")).collect()
    assert [r["reject_reason"] for r in parsed] == [None, None]


def test_only_plain_decimals_are_numbers(spark):
    # Made-up fields: words and suffixes that a cast would take for numbers.
    texts = ["1.5", "-.5", "12", "NaN", "1.5f", "Infinity", "1e3", ""]
    cast = spark.createDataFrame([(t,) for t in texts], "raw string").selectExpr(rp._typed_sql("double", "raw") + " AS n")
    assert [r.n for r in cast.collect()] == [1.5, -0.5, 12.0, None, None, None, None, None]
