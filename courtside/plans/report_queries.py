"""Named queries over landed report files and the loads built on them.

Each function takes ``(spark, tables_dir)``. Loads that write (nightly,
season snapshots, advanced stats) write under a fresh folder of the shared
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions.dates import in_season, iso_date, parse_feed_date
from courtside.functions.names import rebuild_full_name as rebuild
from courtside.operators import games, suggest, tables
from courtside.operators.resolve import (
    resolve_player_id as resolve,
    resolve_player_id_fallback as resolve_fallback,
    unmatched_players as unmatched,
)
from courtside.plans import corrections, ingest
from courtside.sources import reports as rp
from courtside.sources.tables import read_table, table_path
from courtside.workspace import new_run_dir

c = F.col

LINE_POS = ["file_id", "page_no", "line_no"]


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return rp.scan_report_table(spark, root)


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "active_players")


def report_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed report files with a declared schema, one row per file."""
    return rp.with_char_count(_reports(spark, root))


def report_pages(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank pages of every report file with their phase and raw text."""
    return rp.report_pages(_reports(spark, root), keep=("file_id",)).select(
        "file_id", "page_no", "phase", "page"
    )


def page_phase(spark: SparkSession, root: str) -> DataFrame:
    """Playoff or regular-season routing of every non-blank page."""
    return rp.report_pages(_reports(spark, root)).select("file_id", "report_kind", "page_no", "phase")


def page_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of every page after banner and blank-line removal."""
    return rp.report_lines(_reports(spark, root)).select(
        "file_id", "report_kind", "page_no", "line_no", "phase", "line"
    )


def _nightly_parsed(spark: SparkSession, root: str) -> DataFrame:
    return rp.parsed_nightly(_reports(spark, root), keep=("file_id",))


def parse_nightly(spark: SparkSession, root: str) -> DataFrame:
    """Nightly lines cut into the 23-field box-score layout; bad lines left out."""
    kept, _ = rp.split_parsed(_nightly_parsed(spark, root))
    return kept.select(*LINE_POS, "phase", *rp.layout_columns(schemas.NIGHTLY_LAYOUT))


def _cumulative_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.cumulative_lines(_reports(spark, root))


def parse_cumulative_regular(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season total lines cut into the 28-field layout; bad lines left out."""
    kept, _ = rp.split_parsed(ingest.parsed_regular_totals(_cumulative_lines(spark, root)))
    return kept.select(*LINE_POS, *rp.layout_columns(schemas.CUMULATIVE_REGULAR_LAYOUT))


def parse_cumulative_playoffs(spark: SparkSession, root: str) -> DataFrame:
    """Playoff total lines cut into the 26-field layout, four fields dropped."""
    kept, _ = rp.split_parsed(ingest.parsed_playoff_totals(_cumulative_lines(spark, root)))
    return kept.select(
        *LINE_POS, *rp.layout_columns(schemas.CUMULATIVE_PLAYOFFS_LAYOUT, schemas.PLAYOFF_DROPPED)
    )


def report_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every line that fails its layout, with the first reason that applies."""
    _, nightly_rej = rp.split_parsed(_nightly_parsed(spark, root))
    lines = _cumulative_lines(spark, root)
    _, reg_rej = rp.split_parsed(ingest.parsed_regular_totals(lines))
    _, po_rej = rp.split_parsed(ingest.parsed_playoff_totals(lines))
    parts = [(nightly_rej, "nightly"), (reg_rej, "cumulative_regular"), (po_rej, "cumulative_playoffs")]
    out = None
    for df, layout in parts:
        sel = df.select(*LINE_POS, F.lit(layout).alias("layout"), "line", c("reject_reason").alias("reason"))
        out = sel if out is None else out.unionByName(sel)
    return out


def normalize_game_date(spark: SparkSession, root: str) -> DataFrame:
    """The feed's month/day/year dates as DATE and ISO text, NULL when not a real date."""
    lines = rp.nightly_lines(_reports(spark, root))
    raw = F.trim(F.substring("line", 1, 11), F.lit(" \t\r"))
    return lines.select(*LINE_POS, raw.alias("raw_date")).withColumn(
        "game_date", parse_feed_date("raw_date")
    ).withColumn("iso_date", iso_date("game_date"))


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Nightly fields cast to their declared types; bad values become NULL."""
    lines = rp.nightly_lines(_reports(spark, root), keep=("file_id", "report_kind"))
    typed = rp.conform_fields(lines, schemas.NIGHTLY_LAYOUT, LINE_POS)
    return typed.select(
        *LINE_POS, "game_date", "team", "opponent", "player_name", "position",
        "minutes_played", "points_scored",
    )


def rebuild_full_name(spark: SparkSession, root: str) -> DataFrame:
    """'First Last' names rebuilt from season-total names, with fallback keys."""
    reg = parse_cumulative_regular(spark, root)
    full, first, last = rebuild("name_team")
    return reg.select(
        *LINE_POS, "name_team", full.alias("full_name"), first.alias("fallback_first"),
        last.alias("fallback_last"),
    )


def _resolved_nightly(spark: SparkSession, root: str) -> DataFrame:
    return resolve(parse_nightly(spark, root), _roster(spark, root))


def resolve_player_id(spark: SparkSession, root: str) -> DataFrame:
    """Roster id of every parsed nightly line, -1 when missing."""
    return _resolved_nightly(spark, root).select(
        *LINE_POS, "player_name", "first_key", "last_key", "player_id"
    )


def resolve_player_id_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Roster id of every regular-season total line by full name, then first/last."""
    reg = parse_cumulative_regular(spark, root)
    return resolve_fallback(reg, _roster(spark, root)).select(*LINE_POS, "full_name", "player_id")


def unmatched_players(spark: SparkSession, root: str) -> DataFrame:
    """Feed names missing from the roster, with counts and date range."""
    return unmatched(_resolved_nightly(spark, root))


def player_directory(spark: SparkSession, root: str) -> DataFrame:
    """Active players' names and ids."""
    return _roster(spark, root).filter(c("is_active")).select(
        "id", "full_name", "first_name", "last_name"
    )


# --------------------------------------------------------------------- loads

def _box_table(spark: SparkSession, root: str, run: str) -> tables.AppendOnlyTable:
    return tables.AppendOnlyTable(
        spark, schemas.BOX_SCORES, appended=f"{run}/box_scores_appended",
        base=table_path(root, "box_scores"),
    )


def _run_nightly(spark: SparkSession, root: str) -> tuple[tables.AppendOnlyTable, ingest.LoadCounts]:
    run = new_run_dir(spark, "ingest_nightly")
    box = _box_table(spark, root, run)
    outputs = ingest.NightlyOutputs(rejects=f"{run}/rejects", unmatched=f"{run}/unmatched")
    counts = ingest.ingest_nightly(_reports(spark, root), _roster(spark, root), box, outputs)
    return box, counts


def ingest_nightly(spark: SparkSession, root: str) -> DataFrame:
    """Load nightly reports into the box-score table; return the table, one row per line key."""
    box, _ = _run_nightly(spark, root)
    return ingest.stored_box_output(box.read())


def enriched_nightly_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line after a nightly load with its id and derived stats, written as a table and read back."""
    box, _ = _run_nightly(spark, root)
    path = f"{new_run_dir(spark, 'enriched_nightly_lines')}/lines"
    ingest.write_enriched_lines(box.read(), path)
    return spark.read.schema(schemas.ENRICHED_LINES).parquet(path).select(*schemas.ENRICHED_LINES.names)


def _nightly_with_landing(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parsed_nightly_lines(_reports(spark, root).filter(c("report_kind") == rp.NIGHTLY))


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and game date, the games with both teams' lines, and whether all were there when the stats are published."""
    kept, _ = rp.split_parsed(_nightly_with_landing(spark, root))
    return games.feed_coverage(kept)


def stat_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Player lines whose published advanced stats change once corrected box scores are applied."""
    # Checkpointed before anything builds on it, which keeps planning small (see ``ingest.snapshot_rows``).
    kept, _ = rp.split_parsed(_nightly_with_landing(spark, root).checkpoint())
    parsed = ingest.resolved_nightly_lines(kept, _roster(spark, root))
    return corrections.stat_corrections(read_table(spark, root, "box_scores"), parsed)


def roster_match_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The closest roster player for each feed name that is missing from the roster."""
    return suggest.roster_suggestions(unmatched_players(spark, root), _roster(spark, root))


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the box-score table before and after a nightly load."""
    _, counts = _run_nightly(spark, root)
    return spark.createDataFrame(
        [(counts.rows_before, counts.rows_after, counts.added)],
        "rows_before BIGINT, rows_after BIGINT, added BIGINT",
    )


def _run_cumulative(spark: SparkSession, root: str) -> str:
    run = new_run_dir(spark, "ingest_cumulative")
    outputs = ingest.SnapshotOutputs(
        snapshots=f"{run}/snapshots", rejects=f"{run}/rejects", unmatched=f"{run}/unmatched"
    )
    ingest.ingest_cumulative(_reports(spark, root), _roster(spark, root), outputs)
    return outputs.snapshots


def ingest_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Replace each feed's season-total snapshots with its latest cumulative report."""
    path = _run_cumulative(spark, root)
    return ingest.read_snapshots(spark, path).select(*ingest.SNAPSHOT_COLUMNS)


def accrued_stats(spark: SparkSession, root: str) -> DataFrame:
    """Season-to-date totals of matched players from the latest snapshots."""
    path = _run_cumulative(spark, root)
    return ingest.read_snapshots(spark, path).filter(c("player_id") != -1).select(
        "feed", "phase", "team", "scope", "player_id", "player_name", "games_played",
        "minutes", "pts", "ppg",
    )


def snapshot_replace(spark: SparkSession, root: str) -> DataFrame:
    """What each feed holds after its cumulative files have landed: its latest file's rows and nothing older."""
    path = _run_cumulative(spark, root)
    snaps = ingest.read_snapshots(spark, path)
    return snaps.groupBy("feed", "phase").agg(
        F.max("file_id").alias("file_id"), F.count(F.lit(1)).alias("n_rows")
    )


def reconcile_season_totals(spark: SparkSession, root: str, season: int = 2024) -> DataFrame:
    """Feed regular-season totals against totals summed from the box scores.

    The box side is the nightly load of all landed files (computed lazily
    here, nothing written), restricted to the season's regular phase up to
    each feed's THRU date.
    """
    reports = _reports(spark, root)
    roster = _roster(spark, root)
    snap = ingest.read_snapshots(spark, _run_cumulative(spark, root))
    feed = (
        snap.filter((c("phase") == rp.REGULAR) & (c("player_id") != -1))
        .groupBy("team", "player_id")
        .agg(
            F.sum("games_played").cast("int").alias("feed_games"),
            F.sum("pts").cast("int").alias("feed_pts"),
        )
    )
    thru = ingest.title_thru_dates(ingest.latest_cumulative_files(reports)).select("feed", "thru_date")
    kept, _ = rp.split_parsed(ingest.parsed_nightly_lines(reports.filter(c("report_kind") == rp.NIGHTLY)))
    resolved = ingest.resolved_nightly_lines(kept, roster)
    # The date is part of the line key, so other seasons can go before repeated loads are sorted out.
    stored = read_table(spark, root, "box_scores").filter(in_season("game_date", season))
    box = ingest.merged_box_scores(stored, resolved.filter(in_season("game_date", season)))
    box = box.withColumn("feed", F.substring_index("source_file", "/", 1))
    box_side = (
        box.filter((c("season") == season) & (c("phase") == rp.REGULAR) & (c("player_id") != -1))
        .join(thru, "feed")
        .filter(c("game_date") <= c("thru_date"))
        .groupBy("team", "player_id")
        .agg(
            F.count(F.when(c("minutes_played") > 0, 1)).alias("box_games"),
            F.sum("points_scored").cast("bigint").alias("box_pts"),
        )
    )
    both = feed.withColumn("_f", F.lit(True)).join(
        box_side.withColumn("_b", F.lit(True)), ["team", "player_id"], "full_outer"
    )
    in_both = c("_f").isNotNull() & c("_b").isNotNull()
    return both.select(
        "team", "player_id", "feed_games", "box_games", "feed_pts", "box_pts",
        F.when(in_both, c("feed_pts") - c("box_pts")).cast("bigint").alias("pts_diff"),
        F.when(in_both, "both").when(c("_f").isNotNull(), "feed_only").otherwise("box_only")
        .alias("status"),
    )
