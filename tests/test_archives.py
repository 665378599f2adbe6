"""Archive pages against splitting the whole text at once (the texts are made up)."""

from __future__ import annotations

import random

import pytest

from courtside.sources.archives import archive_pages

SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def block_size(spark):
    before = spark.conf.get(SETTING)
    yield lambda size: spark.conf.set(SETTING, size)
    spark.conf.set(SETTING, before)


@pytest.mark.parametrize("size", ["13b", "64b", "100b", "1m"])
def test_pages_do_not_depend_on_the_cuts(spark, tmp_path, block_size, size):
    rng, texts = random.Random(11), {}
    for feed in ("A1", "007", "blank"):
        parts = [rng.choice(["\n" * rng.randrange(1, 14), "é漢 x", "  ", "PLAYOFFS / INCLUDES GAMES OF 1", "row\r"]) for _ in range(120)]
        texts[feed] = "".join(parts) + "end" if feed != "blank" else "\n" * 50
        (tmp_path / f"feed={feed}").mkdir()
        (tmp_path / f"feed={feed}" / "archive.txt").write_bytes(texts[feed].encode())
    block_size(size)
    pages = archive_pages(spark, str(tmp_path))
    found = sorted((r.feed, r.page_no, r.page) for r in pages.collect())
    expected = [(f, k, p) for f, text in texts.items() for k, p in enumerate(text.split("\n" * 4)) if p.strip()]
    assert found == sorted(expected)
    assert {r.phase for r in pages.collect() if r.page.startswith(("PLAYOFFS", "\n\n"))} == {"playoffs"}
