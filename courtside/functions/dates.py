"""Dates as the feed prints them and season arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.numeric import col

FEED_DATE_FORMAT = "M/d/yyyy"


def parse_feed_date(c) -> Column:
    """Read month/day/year text (one- or two-digit month and day) as a DATE.

    Text that is not a real calendar date gives NULL instead of failing the
    job, so bad lines can be quarantined.
    """
    return F.try_to_date(col(c), FEED_DATE_FORMAT)


def iso_date(c) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd")


def in_season(date_col, season: int) -> Column:
    """Whether a date lies in a season, as a range that scans can filter by."""
    return col(date_col).between(F.lit(dt.date(season, 10, 1)), F.lit(dt.date(season + 1, 9, 30)))


def season_of(date_col) -> Column:
    """The year a season starts, rolling over on 1 October."""
    d = col(date_col)
    return F.when(F.month(d) >= 10, F.year(d)).otherwise(F.year(d) - 1).cast("int")
