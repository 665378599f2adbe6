"""Advanced player statistics: lines -> team totals -> pairing -> context -> metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import games, metrics
from courtside.operators.lines import METRIC_COLUMNS, player_lines

ADVANCED_COLUMNS = [
    "id", "game_date", "team", "opponent", "player_name", "stops", "stops_pct",
    "team_def_rating", "def_rating", "game_score", "usage_rate", "eff_fg_pct", "off_rating",
]


@dataclass
class GameFrames:
    """The shared stages of every game metric, built lazily from box scores.

    ``fg_includes_threes`` is for feeds whose field goals already count
    threes (the stored feed counts twos only).
    """

    lines: DataFrame
    team_totals: DataFrame
    pairing: DataFrame
    fg_includes_threes: bool = False

    @classmethod
    def from_box_scores(cls, box: DataFrame, fg_includes_threes: bool = False) -> "GameFrames":
        return cls.from_lines(player_lines(box), fg_includes_threes)

    @classmethod
    def settled(cls, box: DataFrame, fg_includes_threes: bool = False) -> "GameFrames":
        """The same stages over lines that are deduplicated once and written to the checkpoint folder.

        Player metrics read the lines three times: for a team's totals, its opponent's, and the lines themselves.
        """
        return cls.from_lines(player_lines(box).select(*METRIC_COLUMNS).checkpoint(), fg_includes_threes)

    @classmethod
    def from_lines(cls, lines: DataFrame, fg_includes_threes: bool = False) -> "GameFrames":
        totals = games.team_game_totals(lines, fg_includes_threes)
        return cls(lines, totals, games.team_opponent_pairing(totals), fg_includes_threes)

    def team_terms(self, variant: str = metrics.LEGACY) -> DataFrame:
        return metrics.with_team_terms(self.pairing, variant)

    def context(self, variant: str = metrics.LEGACY) -> DataFrame:
        """Player lines with team totals and every team term attached."""
        return games.player_game_context(self.lines, self.team_terms(variant), self.fg_includes_threes)

    def player_metrics(self, variant: str = metrics.LEGACY) -> DataFrame:
        return metrics.with_player_terms(self.context(variant), variant)


def advanced_player_stats(box: DataFrame, variant: str = metrics.LEGACY,
                          fg_includes_threes: bool = False) -> DataFrame:
    """One row per paired player line with defensive and offensive columns together."""
    m = GameFrames.settled(box, fg_includes_threes).player_metrics(variant)
    return m.select(
        "id", "game_date", "team", "opponent", "player_name", "stops",
        F.col("stop_pct").alias("stops_pct"), "team_def_rating", "def_rating",
        "game_score", "usage_rate", "eff_fg_pct", "off_rating",
    )
