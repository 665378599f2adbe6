"""Landed report files: scan, split into pages and lines, cut fixed-width fields.

A report is UTF-8 text whose pages are separated by four newlines. A playoff
page starts with a ``PLAYOFFS / INCLUDES GAMES OF`` banner (or with two
newlines); any other page is regular-season. Each page carries a title or
banner, a blank line and a header line before its data rows.

All of it is expressed with Spark string functions (``split``,
``posexplode``, ``regexp_replace``, ``substring``), so one file is one row
and every page and line is produced inside generated code; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions.dates import FEED_DATE_FORMAT
from courtside.sources.tables import read_table

PAGE_SEPARATOR = "\n\n\n\n"
PLAYOFF_BANNER = "PLAYOFFS / INCLUDES GAMES OF "
# A playoff page loses its banner (to the end of its line) and every run of
# two or more newlines; a regular page loses every pair of newlines.
PLAYOFF_STRIP = r"PLAYOFFS / INCLUDES GAMES OF [^\n]*|\n\n+"
REGULAR_STRIP = r"\n\n"

NIGHTLY = "nightly"
CUMULATIVE = "cumulative"
PLAYOFFS = "playoffs"
REGULAR = "regular"

REPORT_COLUMNS = ["file_id", "feed", "report_kind", "file_name", "landed_at", "content"]


def scan_report_table(spark: SparkSession, root: str) -> DataFrame:
    """Report files stored as a table, one row per file, content whole."""
    return read_table(spark, root, "report_files")


def scan_report_texts(spark: SparkSession, path: str, feed: str, report_kind: str) -> DataFrame:
    """Report files landed as plain text files, one row per file.

    ``wholetext`` keeps a file in one row so page and line positions are
    exact. ``file_id`` is a stable hash of the path; ``landed_at`` is the
    file's modification time.
    """
    raw = (
        spark.read.text(path, wholetext=True)
        .select("value", "_metadata.file_path", "_metadata.file_modification_time")
    )
    return raw.select(
        F.xxhash64("file_path").alias("file_id"),
        F.lit(feed).alias("feed"),
        F.lit(report_kind).alias("report_kind"),
        F.col("file_path").alias("file_name"),
        F.col("file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("content"),
    )


def with_char_count(reports: DataFrame) -> DataFrame:
    return reports.select(*REPORT_COLUMNS, F.char_length("content").cast("int").alias("n_chars"))


def drop_first_line(content) -> Column:
    """Remove everything up to and including the first newline."""
    c = F.col(content) if isinstance(content, str) else content
    return F.regexp_replace(c, r"\A[^\n]*\n", "")


def page_phase(page) -> Column:
    p = F.col(page) if isinstance(page, str) else page
    return F.when(
        F.startswith(p, F.lit(PLAYOFF_BANNER)) | F.startswith(p, F.lit("\n\n")), F.lit(PLAYOFFS)
    ).otherwise(F.lit(REGULAR))


def report_pages(reports: DataFrame, keep=("file_id", "report_kind")) -> DataFrame:
    """One row per non-blank page: page_no counts every split piece from 0."""
    pieces = reports.select(
        *keep, F.posexplode(F.split("content", PAGE_SEPARATOR, -1)).alias("page_no", "page")
    )
    return (
        pieces.filter(F.col("page").rlike(r"\S"))
        .withColumn("page_no", F.col("page_no").cast("int"))
        .withColumn("phase", page_phase("page"))
    )


def page_lines(pages: DataFrame, keep=("file_id", "report_kind")) -> DataFrame:
    """Data lines of pages: strip banner and blank-line runs, skip line 0.

    Removing blank-line runs glues neighbouring lines; a glued data line then
    overruns its layout and is rejected when parsed.
    """
    cleaned = F.when(
        F.col("phase") == PLAYOFFS, F.regexp_replace("page", PLAYOFF_STRIP, "")
    ).otherwise(F.regexp_replace("page", REGULAR_STRIP, ""))
    lines = pages.select(
        *keep, "page_no", "phase", F.posexplode(F.split(cleaned, "\n", -1)).alias("line_no", "line")
    )
    return (
        lines.filter((F.col("line_no") > 0) & F.col("line").rlike(r"\S"))
        .withColumn("line_no", F.col("line_no").cast("int"))
    )


def report_lines(reports: DataFrame, keep=("file_id", "report_kind")) -> DataFrame:
    return page_lines(report_pages(reports, keep), keep)


# ---------------------------------------------------------------- fixed width

# Characters trimmed from both ends of a field.
_FIELD_TRIM = " \\t\\r"


def _raw_sql(layout, line: str) -> list[str]:
    """SQL text cutting each field: trimmed text, NULL when empty."""
    out = []
    start = 1
    for name, width, _ in layout:
        out.append(
            f"nullif(trim(BOTH '{_FIELD_TRIM}' FROM substring({line}, {start}, {width})), '') AS _r_{name}"
        )
        start += width
    return out


def _typed_sql(kind: str, raw: str) -> str:
    if kind == "date":
        return f"try_to_date({raw}, '{FEED_DATE_FORMAT}')"
    if kind == "int":
        return f"try_cast({raw} AS INT)"
    if kind == "double":
        return f"CASE WHEN {raw} RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$' THEN try_cast({raw} AS DOUBLE) END"
    return raw


def conform_fields(lines: DataFrame, layout, keep, line: str = "line") -> DataFrame:
    """Cut and type every field; unparseable values become NULL (no rejects)."""
    raw = lines.selectExpr(*keep, *_raw_sql(layout, line))
    return raw.selectExpr(*keep, *[f"{_typed_sql(k, f'_r_{n}')} AS {n}" for n, _, k in layout])


def parse_fixed_width(
    lines: DataFrame, layout, name_field: str, keep, check_date: bool, line: str = "line"
) -> DataFrame:
    """Typed fields plus ``reject_reason`` (NULL for a good line).

    The reason is the first that applies: ``too_long`` (line longer than the
    layout), ``no_comma`` (name without a comma), ``bad_date`` (not a real
    M/D/YYYY date; nightly layout only) and ``bad_number`` (a non-empty
    numeric field that does not parse).
    """
    keep = list(keep)
    width = schemas.layout_width(layout)
    raw = lines.selectExpr(*keep, line, *_raw_sql(layout, line))
    typed = [f"{_typed_sql(k, f'_r_{n}')} AS {n}" for n, _, k in layout]
    bad_number = " OR ".join(
        f"(_r_{n} IS NOT NULL AND {n} IS NULL)" for n, _, k in layout if k in ("int", "double")
    ) or "FALSE"
    name = f"_r_{name_field}"
    reason = [
        f"CASE WHEN char_length({line}) > {width} THEN 'too_long'",
        f" WHEN {name} IS NULL OR instr({name}, ',') = 0 THEN 'no_comma'",
    ]
    if check_date:
        for n, _, k in layout:
            if k == "date":
                reason.append(f" WHEN {n} IS NULL THEN 'bad_date'")
    reason.append(f" WHEN {bad_number} THEN 'bad_number' END")
    return raw.selectExpr(*keep, line, *[f"_r_{n}" for n, _, _ in layout], *typed).selectExpr(
        *keep, line, *[n for n, _, _ in layout], "".join(reason) + " AS reject_reason"
    )


def parse_nightly_lines(lines: DataFrame, keep) -> DataFrame:
    return parse_fixed_width(lines, schemas.NIGHTLY_LAYOUT, "player_name", keep, check_date=True)


def parse_regular_total_lines(lines: DataFrame, keep) -> DataFrame:
    return parse_fixed_width(
        lines, schemas.CUMULATIVE_REGULAR_LAYOUT, "name_team", keep, check_date=False
    )


def parse_playoff_total_lines(lines: DataFrame, keep) -> DataFrame:
    return parse_fixed_width(
        lines, schemas.CUMULATIVE_PLAYOFFS_LAYOUT, "name", keep, check_date=False
    )


def layout_columns(layout, drop=()) -> list[str]:
    return [n for n, _, _ in layout if n not in drop]


def nightly_lines(reports: DataFrame, keep=("file_id", "report_kind")) -> DataFrame:
    """Lines of nightly report files."""
    return report_lines(reports.filter(F.col("report_kind") == NIGHTLY), keep)


def parsed_nightly(reports: DataFrame, keep=("file_id",)) -> DataFrame:
    """Nightly lines parsed, good and bad together (see ``reject_reason``)."""
    lines = nightly_lines(reports, tuple(keep) + ("report_kind",))
    return parse_nightly_lines(lines, list(keep) + ["page_no", "line_no", "phase"])


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected rows) of a parsed-lines frame."""
    kept = parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason", "line")
    rejected = parsed.filter(F.col("reject_reason").isNotNull())
    return kept, rejected
