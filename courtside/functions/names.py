"""Player-name handling: lookup keys from feed names and roster collation.

Feed names are printed ``Last[ Suffix], First``. Lookups compare names the
way the roster database did: case and accents are ignored, every other
character (spaces included) counts. Spark's ``UNICODE_CI_AI`` collation
gives exactly that. A collated key that is a column of its own can join by
hash; a cast inside the join condition cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.numeric import col

NAME_COLLATION = "UNICODE_CI_AI"


def name_key(c) -> Column:
    """A name compared ignoring case and accents only."""
    return col(c).cast(f"string collate {NAME_COLLATION}")


def _first_token(c) -> Column:
    return F.nullif(F.regexp_extract(c, r"\S+", 0), F.lit(""))


def split_player_name(name) -> tuple[Column, Column]:
    """(first_key, last_key) of a ``Last, First`` name.

    first_key is the first whitespace-separated token after the first comma,
    last_key the first token before it. Both are NULL without a comma; a side
    without a token is NULL.
    """
    name = col(name)
    pos = F.instr(name, ",")
    has_comma = pos > 0
    before = F.substring(name, F.lit(1), pos - 1)
    after = F.substr(name, pos + 1)
    first_key = F.when(has_comma, _first_token(after))
    last_key = F.when(has_comma, _first_token(before))
    return first_key, last_key


def _strip(c) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def rebuild_full_name(name_team) -> tuple[Column, Column, Column]:
    """(full_name, fallback_first, fallback_last) of a season-total name.

    ``Last, A B`` becomes ``A Last B`` when exactly two space-separated parts
    follow the comma (so a trailing suffix stays last); otherwise
    ``<given> Last``. A third comma field is ignored. The fallback keys are the
    first part of the given name and the whole surname field.
    """
    parts = F.split(col(name_team), ",")
    surname = F.get(parts, 0)
    given = _strip(F.get(parts, 1))
    given_parts = F.split(given, " ")
    full_name = F.when(
        F.size(given_parts) == 2,
        F.concat_ws(" ", F.get(given_parts, 0), surname, F.get(given_parts, 1)),
    ).otherwise(F.concat_ws(" ", given, surname))
    return full_name, F.get(given_parts, 0), surname
