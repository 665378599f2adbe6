"""Load jobs: nightly box scores, season-total snapshots and advanced stats.

Every load is idempotent. Nightly lines append only line keys the box-score
table lacks (first load wins); snapshots replace a feed's rows whole; the
advanced stats table replaces exactly the dates it recomputes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions import boxscore as bx
from courtside.functions.boxscore import LINE_KEY, line_key_columns
from courtside.functions.dates import parse_feed_date, season_of
from courtside.functions.numeric import div, r2
from courtside.operators import tables
from courtside.operators.lines import first_per_key, player_lines
from courtside.operators.resolve import (
    resolve_player_id,
    resolve_player_id_fallback,
    unmatched_players,
)
from courtside.plans.advanced import advanced_player_stats
from courtside.sources import reports as rp

c = F.col

BOX_OUTPUT = [
    "game_date", "team", "opponent", "player_name", "position", *schemas.BOX_STATS,
    "player_id", "phase", "season",
]

REPORT_KEEP = ("file_id", "feed", "file_name", "landed_at")

# ------------------------------------------------------------------ nightly


def parsed_nightly_lines(reports: DataFrame) -> DataFrame:
    """Nightly lines parsed with file metadata; ``reject_reason`` NULL when good."""
    return rp.parsed_nightly(reports, keep=REPORT_KEEP)


def resolved_nightly_lines(kept: DataFrame, roster: DataFrame) -> DataFrame:
    """Good nightly lines with player_id and season, keyed like stored rows."""
    return resolve_player_id(kept, roster).withColumn("season", season_of("game_date"))


def first_parsed_per_key(resolved: DataFrame) -> DataFrame:
    """Among parsed lines, the earliest landed copy of each line key."""
    keyed = resolved.select("*", *line_key_columns())
    order = [c("landed_at"), c("file_id"), c("page_no"), c("line_no")]
    return first_per_key(keyed, LINE_KEY, order)


def as_box_rows(lines: DataFrame, line_id: Column) -> DataFrame:
    """Parsed lines in the stored box-score layout under the given load sequence id."""
    return lines.select(
        line_id.cast("bigint").alias("line_id"),
        *BOX_OUTPUT[:-3], "player_id", "phase", "season",
        c("file_name").alias("source_file"),
        c("landed_at").alias("loaded_at"),
    )


def merged_box_scores(stored: DataFrame, resolved: DataFrame) -> DataFrame:
    """Stored rows and new parsed lines, one row per line key.

    A stored row wins (smallest line_id), else the earliest parsed copy.
    Lazy: nothing is written.
    """
    stored_keyed = stored.select("*", *line_key_columns())
    new = first_parsed_per_key(resolved).join(stored_keyed.select(*LINE_KEY), LINE_KEY, "left_anti")
    return player_lines(stored).select(*BOX_OUTPUT, "source_file").unionByName(
        as_box_rows(new.drop(*LINE_KEY), F.lit(None)).select(*BOX_OUTPUT, "source_file")
    )


def rows_of_same_dates(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """The stored rows of the game dates that ``lines`` cover.

    The first and last date reach the scan as a filter; the semi-join leaves out the dates between them
    that no line has.
    """
    dates = lines.select("game_date").filter(c("game_date").isNotNull()).distinct()
    first, last = dates.agg(F.min("game_date"), F.max("game_date")).first()
    return stored.filter(c("game_date").between(F.lit(first), F.lit(last))).join(dates, "game_date", "left_semi")


@dataclass
class LoadCounts:
    rows_before: int
    rows_after: int
    #: The load's good lines, new or already stored.
    lines: DataFrame | None = None

    @property
    def added(self) -> int:
        return self.rows_after - self.rows_before


@dataclass
class NightlyOutputs:
    """Where a nightly load writes besides the box-score table."""

    rejects: str
    unmatched: str


def ingest_nightly(
    reports: DataFrame,
    roster: DataFrame,
    box: tables.AppendOnlyTable,
    outputs: NightlyOutputs,
) -> LoadCounts:
    """Load nightly report files into the box-score table.

    Parsed lines are checkpointed once (the shared folder), then feed three
    writes: rejected lines with file, page, line and reason; names missing
    from the roster; and the line keys the table lacks, appended.
    """
    parsed = parsed_nightly_lines(reports.filter(c("report_kind") == rp.NIGHTLY)).checkpoint()
    kept, rejected = rp.split_parsed(parsed)
    rejected.select(
        "file_id", "page_no", "line_no", F.lit(rp.NIGHTLY).alias("layout"), "line",
        c("reject_reason").alias("reason"),
    ).write.mode("overwrite").parquet(outputs.rejects)
    resolved = resolved_nightly_lines(kept, roster)
    unmatched_players(resolved).write.mode("overwrite").parquet(outputs.unmatched)

    before = box.read().count()
    firsts = first_parsed_per_key(resolved)
    # Only stored rows of the dates the reports cover can share a line key.
    stored_keys = rows_of_same_dates(box.read(), kept).select(*line_key_columns())
    new = firsts.join(stored_keys, LINE_KEY, "left_anti").drop(*LINE_KEY)
    highest = box.read().agg(F.coalesce(F.max("line_id"), F.lit(0))).first()[0]
    new = as_box_rows(new, F.monotonically_increasing_id() + highest + 1).checkpoint()
    if new.limit(1).count():
        box.append(new)
    return LoadCounts(before, box.read().count(), kept)


def stored_box_output(box: DataFrame) -> DataFrame:
    """The box-score table as a load leaves it: one row per line key."""
    return player_lines(box).select(*BOX_OUTPUT)


def enriched_lines(lines: DataFrame) -> DataFrame:
    """Player lines with their player-game id, shooting percentages, assist ratio and double-digit count."""
    return lines.select(
        bx.player_game_id().alias("id"), *BOX_OUTPUT,
        bx.pct("field_goals", "field_goal_attempts").alias("field_goal_percentage"),
        bx.pct("three_point_field_goals", "three_point_field_goal_attempts").alias("three_point_percentage"),
        bx.pct("free_throws", "free_throw_attempts").alias("free_throw_percentage"),
        r2(div("assists", "turnovers")).alias("assist_to_turnover"),
        bx.double_digit_count().alias("dbl_trpl_double"),
    )


def write_enriched_lines(box: DataFrame, path: str) -> None:
    """Store the lines of the given box scores with their derived stats, replacing exactly their dates."""
    tables.replace_partitions(enriched_lines(stored_box_output(box)), path, ["game_date"])


# --------------------------------------------------------------- cumulative

SNAPSHOT_COLUMNS = [
    "feed", "phase", "scope", "ident", "team", "player_name", "player_id", "games_played",
    "games_started", "minutes", "fg", "fga", "fg_pct", "fg3", "fg3a", "fg3_pct", "ft", "fta",
    "ft_pct", "orb", "drb", "trb", "ast", "pf", "dq", "stl", "tov", "blk", "pts", "ppg", "high",
]

_REGULAR_RENAMES = {
    "name_team": "player_name", "tot_min": "minutes", "off_reb": "orb", "def_reb": "drb",
    "tot_reb": "trb", "st": "stl", "tr_ovr": "tov", "blks": "blk", "tot_pts": "pts",
}
_PLAYOFF_RENAMES = {
    "name": "player_name", "gms": "games_played", "gms_start": "games_started",
    "off_rbd": "orb", "def_rbd": "drb", "tot_rbd": "trb", "hi": "high",
}

SNAPSHOT_KEY = ["feed", "phase", "team", "player_name", "scope"]


def latest_cumulative_files(reports: DataFrame) -> DataFrame:
    """Each feed's latest cumulative file (landed_at, then larger file_id)."""
    files = reports.filter(c("report_kind") == rp.CUMULATIVE).select("feed", "landed_at", "file_id")
    latest = first_per_key(files, ["feed"], [c("landed_at").desc(), c("file_id").desc()])
    return reports.join(latest.select("file_id"), "file_id", "left_semi")


def cumulative_file_periods(reports: DataFrame) -> DataFrame:
    """(file_id, landed_at, replaced_at) of all cumulative files: a feed's totals are those of a file until its next one lands."""
    following = F.lead("landed_at").over(Window.partitionBy("feed").orderBy("landed_at", "file_id"))
    files = reports.filter(c("report_kind") == rp.CUMULATIVE)
    return files.select("file_id", "landed_at", following.alias("replaced_at"))


def cumulative_lines(reports: DataFrame) -> DataFrame:
    keep = ("file_id", "feed", "report_kind")
    return rp.report_lines(reports.filter(c("report_kind") == rp.CUMULATIVE), keep)


def parsed_regular_totals(lines: DataFrame) -> DataFrame:
    keep = ["file_id", "feed", "page_no", "line_no"]
    return rp.parse_regular_total_lines(lines.filter(c("phase") == rp.REGULAR), keep)


def parsed_playoff_totals(lines: DataFrame) -> DataFrame:
    keep = ["file_id", "feed", "page_no", "line_no"]
    return rp.parse_playoff_total_lines(lines.filter(c("phase") == rp.PLAYOFFS), keep)


def _renamed(df: DataFrame, renames: dict) -> DataFrame:
    return df.select(*[c(n).alias(renames.get(n, n)) for n in df.columns])


def snapshot_rows(reports: DataFrame, roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot rows, rejected lines) of the given cumulative files.

    Regular totals resolve by rebuilt full name with a first/last fallback;
    playoff totals by first and last name keys. A repeated line counts once,
    the first in its file. Runs the parse eagerly (see below).
    """
    lines = cumulative_lines(reports)
    # Parsed lines are checkpointed: it cuts the lineage the name joins,
    # union and dedupe build on (keeping planning small), and both the
    # snapshot and the rejects read the same parse.
    reg_kept, reg_rej = rp.split_parsed(parsed_regular_totals(lines).checkpoint())
    po_kept, po_rej = rp.split_parsed(parsed_playoff_totals(lines).checkpoint())
    reg = resolve_player_id_fallback(reg_kept, roster)
    reg = _renamed(reg, _REGULAR_RENAMES).withColumns({
        "phase": F.lit(rp.REGULAR), "ident": F.lit(None).cast("string"),
    })
    po = resolve_player_id(po_kept, roster, name="name")
    po = _renamed(po, _PLAYOFF_RENAMES).withColumns({
        "phase": F.lit(rp.PLAYOFFS), "scope": F.lit(None).cast("string"),
        "fg_pct": F.lit(None).cast("double"), "fg3_pct": F.lit(None).cast("double"),
        "ft_pct": F.lit(None).cast("double"), "ppg": F.lit(None).cast("double"),
    })
    cols = SNAPSHOT_COLUMNS + ["file_id", "page_no", "line_no"]
    both = reg.select(*cols).unionByName(po.select(*cols))
    firsts = first_per_key(both, ["file_id", *SNAPSHOT_KEY], [c("page_no"), c("line_no")])
    rejected = reg_rej.select(
        "file_id", "page_no", "line_no", F.lit("cumulative_regular").alias("layout"), "line",
        c("reject_reason").alias("reason"),
    ).unionByName(po_rej.select(
        "file_id", "page_no", "line_no", F.lit("cumulative_playoffs").alias("layout"), "line",
        c("reject_reason").alias("reason"),
    ))
    return firsts.select(*SNAPSHOT_COLUMNS, "file_id"), rejected


@dataclass
class SnapshotOutputs:
    snapshots: str
    rejects: str
    unmatched: str


def ingest_cumulative(reports: DataFrame, roster: DataFrame, outputs: SnapshotOutputs) -> None:
    """Replace each landed feed's snapshot (both phases) with its latest file.

    The snapshot table is partitioned by feed, so a feed's partition is
    replaced whole while feeds without a new file stay untouched. Beside the
    totals, a feed holds one row without a phase that names its file: it
    replaces old totals even when the file has no good line, and tells a
    later load which files are older than what the feed holds.
    """
    latest = latest_cumulative_files(reports)
    files = not_superseded(latest, outputs.snapshots).checkpoint()
    rows, rejected = snapshot_rows(latest.join(files.select("file_id"), "file_id", "left_semi"), roster)
    rows = rows.checkpoint()
    rejected.write.mode("overwrite").parquet(outputs.rejects)
    (
        rows.filter(c("player_id") == -1)
        .groupBy("player_name")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .write.mode("overwrite").parquet(outputs.unmatched)
    )
    named = rows.withColumn("landed_at", F.lit(None).cast("timestamp_ntz")).unionByName(files, allowMissingColumns=True)
    tables.replace_partitions(named, outputs.snapshots, ["feed"])


def not_superseded(files: DataFrame, snapshots: str) -> DataFrame:
    """(feed, file_id, landed_at) of the files that are no older than the one their feed holds."""
    stored = tables.AppendOnlyTable(files.sparkSession, schemas.SEASON_SNAPSHOTS, appended=snapshots).read()
    held = stored.filter(c("phase").isNull()).select("feed", F.struct("landed_at", "file_id").alias("held"))
    return (
        files.select("feed", "file_id", "landed_at")
        .join(held, "feed", "left")
        .filter(c("held").isNull() | (F.struct("landed_at", "file_id") >= c("held")))
        .drop("held")
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.schema(schemas.SEASON_SNAPSHOTS).parquet(path)
    return stored.filter(c("phase").isNotNull()).select(*SNAPSHOT_COLUMNS, "file_id")


# ----------------------------------------------------------- advanced stats

def write_advanced_stats(box: DataFrame, path: str, variant: str = "legacy") -> None:
    """Recompute the advanced stats of the given lines and replace exactly their dates.

    Defensive and offensive columns are written together in one job.
    """
    stats = advanced_player_stats(box, variant)
    tables.replace_partitions(stats, path, ["game_date"])


def title_thru_dates(reports: DataFrame) -> DataFrame:
    """Per cumulative file, the date after THRU in its first line."""
    first_line = F.substring_index(c("content"), "\n", 1)
    return reports.select(
        "file_id", "feed",
        parse_feed_date(F.regexp_extract(first_line, r"THRU\s+(\S+)", 1)).alias("thru_date"),
    )


# ------------------------------------------------------------------ backfill

BACKFILL_COLUMNS = ["file_id", "page_no", "line_no", "phase", "game_date", "team", "opponent",
                    "player_name", "points_scored"]


def backfill_nightly(saved_reports: DataFrame) -> DataFrame:
    """Parse locally saved nightly reports whose first line is a preamble.

    Exactly the first line (through its newline) is dropped; the rest is read
    as a nightly report, so rows keep the original pages and line numbers.
    """
    stripped = saved_reports.withColumn("content", rp.drop_first_line("content"))
    kept, _ = rp.split_parsed(rp.parsed_nightly(stripped, keep=("file_id",)))
    return kept.select(*BACKFILL_COLUMNS)
