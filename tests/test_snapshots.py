"""Season snapshots: a feed holds its latest file's totals and nothing older."""

from __future__ import annotations

import datetime as dt
import tempfile

from courtside import schemas
from courtside.plans import ingest
from courtside.sources.tables import read_table


def test_latest_file_replaces_a_feed_whole(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    outputs = ingest.SnapshotOutputs(snapshots=f"{run}/snapshots", rejects=f"{run}/rejects", unmatched=f"{run}/unmatched")
    roster = read_table(spark, small_dir, "active_players")
    totals = read_table(spark, small_dir, "report_files").filter("report_kind = 'cumulative'").orderBy("file_id").first()

    def load(file_id, content):
        row = (file_id, "007", "cumulative", f"{file_id}.txt", dt.datetime(2025, 1, file_id), content)
        ingest.ingest_cumulative(spark.createDataFrame([row], schemas.REPORT_FILES), roster, outputs)
        return sorted(map(str, ingest.read_snapshots(spark, outputs.snapshots).collect()))

    # Made up: a later report whose only line is broken.
    broken = "TOTALS\n\nHEADER\nno comma in this line"
    held = load(5, totals["content"])
    assert held and all("feed='007'" in row for row in held)
    assert load(4, broken) == held  # older than what the feed holds
    assert load(5, totals["content"]) == held
    assert load(6, broken) == []
