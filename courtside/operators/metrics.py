"""Basketball metrics as layers of named columns.

Team terms are added to the team-game pairing (one row per team-game) before
it is joined to player lines, so the per-line work is only the player
terms. Each term is Spark SQL text and each family of terms is one
``selectExpr`` in dependency order, later terms naming earlier ones
(lateral column aliases): Spark analyzes a family once and computes every
shared subexpression once. Literals are doubles (``0.4D``) so arithmetic
stays in DOUBLE; ``try_divide`` gives NULL on a zero divisor.

Two variants exist. ``legacy`` reproduces the arithmetic the stored stats were built with,
including its slips: defensive possessions without brackets around
``att - made``, stop rate over team minutes, free-throw misses that cost no
possession on an 0-for-n line, and effective FG% over two-point makes.
``standard`` uses the published formulas for those four terms.

Inputs: ``made = fg + fg3`` and ``att = fga + fg3a`` (field goals count
twos only); ``t_x`` is the team's game sum of ``x`` and ``o_x`` its
opponent's. Every division yields NULL on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LEGACY = "legacy"
STANDARD = "standard"
VARIANTS = (LEGACY, STANDARD)

def _check(variant: str) -> None:
    if variant not in VARIANTS:
        raise ValueError(f"variant must be one of {VARIANTS}, got {variant!r}")


def with_terms(df: DataFrame, terms: list[tuple[str, str]]) -> DataFrame:
    """Append named SQL terms in one projection; a term may name earlier ones."""
    return df.selectExpr("*", *[f"{expr} AS {name}" for name, expr in terms])


def _r2(x: str) -> str:
    """Two decimals, halves to even."""
    return f"rint(({x}) * 100D) / 100D"


# ------------------------------------------------------------------ team terms

def possession_terms() -> list[tuple[str, str]]:
    """team_poss and opp_poss estimates and their mean, game_poss."""
    return [
        ("team_poss", "t_att + 0.4D * t_fta"
         " - 1.07D * try_divide(t_orb, t_orb + o_drb) * (t_att - t_made) + t_tov"),
        ("opp_poss", "o_att + 0.4D * o_fta"
         " - 1.07D * try_divide(o_orb, o_orb + t_drb) * (o_att - o_made) + o_tov"),
        ("game_poss", "0.5D * (team_poss + opp_poss)"),
    ]


def defensive_team_terms(variant: str = LEGACY) -> list[tuple[str, str]]:
    """dor_pct, dfg_pct, fmwt, def_poss, team_def_rating and d_pts_per_scposs.

    The standard variant needs ``game_poss``. ``tdr`` keeps the unrounded
    team rating that the player rating builds on. The legacy defensive
    possessions lack the brackets around ``t_att - t_made``.
    """
    _check(variant)
    def_poss = (
        "t_att + 0.4D * t_fta - 1.07D * try_divide(t_orb, t_orb + o_drb) * t_att - t_made + t_tov"
        if variant == LEGACY else "game_poss"
    )
    return [
        ("dor_pct", "try_divide(o_orb, o_orb + t_drb)"),
        ("dfg_pct", "try_divide(o_made, o_att)"),
        ("def_poss", def_poss),
        ("o_ft_miss_sq", "power(1D - try_divide(o_ft, o_fta), 2)"),
        ("fmwt", "try_divide(dfg_pct * (1D - dor_pct),"
                 " dfg_pct * (1D - dor_pct) + (1D - dfg_pct) * dor_pct)"),
        ("tdr", "100D * try_divide(o_pts, def_poss)"),
        ("d_pts_per_scposs", "try_divide(o_pts, o_made + (1D - o_ft_miss_sq) * o_fta * 0.4D)"),
        ("team_def_rating", _r2("tdr")),
    ]


def offensive_team_terms() -> list[tuple[str, str]]:
    """team_scposs, team_orb_pct, team_play_pct and orb_weight."""
    return [
        ("team_scposs", "t_made + (1D - power(1D - try_divide(t_ft, t_fta), 2)) * t_fta * 0.4D"),
        ("team_orb_pct", "try_divide(t_orb, t_orb + o_drb)"),
        ("team_play_pct", "try_divide(team_scposs, t_att + 0.4D * t_fta + t_tov)"),
        ("orb_weight", "try_divide((1D - team_orb_pct) * team_play_pct,"
                       " (1D - team_orb_pct) * team_play_pct + team_orb_pct * (1D - team_play_pct))"),
    ]


def with_possessions(pairs: DataFrame) -> DataFrame:
    return with_terms(pairs, possession_terms())


def with_team_terms(pairs: DataFrame, variant: str = LEGACY) -> DataFrame:
    """Every team term on the team-game pairing, in one projection."""
    return with_terms(
        pairs, possession_terms() + defensive_team_terms(variant) + offensive_team_terms()
    )


# ---------------------------------------------------------------- line terms

GAME_SCORE = _r2(
    "pts + 0.4D * made - 0.7D * att - 0.4D * (fta - ft) + 0.7D * orb + 0.3D * drb + stl"
    " + 0.7D * ast + 0.7D * blk - 0.4D * pf - tov"
)


def eff_fg_pct_expr(variant: str = LEGACY) -> str:
    """Threes weighted 1.5; 0 without attempts. The legacy numerator uses
    two-point makes, the standard one all makes."""
    _check(variant)
    makes = "fg" if variant == LEGACY else "made"
    return f"coalesce({_r2(f'try_divide({makes} + 0.5D * fg3, att)')}, 0D)"


def line_terms(variant: str = LEGACY) -> list[tuple[str, str]]:
    """game_score and eff_fg_pct: they need only the line's own stats."""
    return [("game_score", GAME_SCORE), ("eff_fg_pct", eff_fg_pct_expr(variant))]


def with_line_terms(lines: DataFrame, variant: str = LEGACY) -> DataFrame:
    return with_terms(lines, line_terms(variant))


# -------------------------------------------------------------- player terms

def defensive_player_terms(variant: str = LEGACY) -> list[tuple[str, str]]:
    """stops1, stops2, stops, stop_pct and def_rating per line.

    The legacy stop rate divides by team minutes, the standard one by
    the player's own.
    """
    _check(variant)
    minutes = "t_mp" if variant == LEGACY else "mp"
    return [
        ("stops1", "stl + blk * fmwt * (1D - 1.07D * dor_pct) + drb * (1D - fmwt)"),
        ("stops2", "(try_divide(o_att - o_made - t_blk, t_mp) * fmwt * (1D - 1.07D * dor_pct)"
                   " + try_divide(o_tov - t_stl, t_mp)) * mp"
                   " + try_divide(pf, t_pf) * 0.4D * o_fta * o_ft_miss_sq"),
        ("stops", "stops1 + stops2"),
        ("stop_pct", f"try_divide(stops * o_mp, def_poss * {minutes})"),
        ("def_rating", "tdr + 0.2D * (100D * d_pts_per_scposs * (1D - stop_pct) - tdr)"),
    ]


def offensive_player_terms(variant: str = LEGACY) -> list[tuple[str, str]]:
    """Usage, scoring and total possessions, points produced, offensive rating.

    The legacy formula charges no missed-free-throw possessions on an 0-for-n
    line; the standard variant does.
    """
    _check(variant)
    ftx = (
        "coalesce(ft_miss_sq * 0.4D * fta, 0D)" if variant == LEGACY
        else "CASE WHEN fta > 0 THEN power(1D - try_divide(ft, fta), 2) * 0.4D * fta ELSE 0D END"
    )
    return [
        ("usage_rate", _r2("try_divide(100D * (att + 0.44D * fta + tov) * (t_mp / 5D),"
                           " mp * (t_att + 0.44D * t_fta + t_tov))")),
        ("floor_share", "try_divide(mp, t_mp / 5D)"),
        ("mate_eff", "try_divide((t_pts - t_ft) - (pts - ft), 2 * (t_att - att))"),
        ("ft_miss_sq", "power(1D - try_divide(nullif(ft, 0), fta), 2)"),
        ("qast", "floor_share * 1.14D * try_divide(t_ast - ast, t_made)"
                 " + try_divide(try_divide(t_ast * mp * 5, t_mp) - ast,"
                 " try_divide(t_made * mp * 5, t_mp) - made) * (1D - floor_share)"),
        ("self_share", "1D - 0.5D * try_divide(nullif(pts - ft, 0), 2 * att) * qast"),
        ("ast_part", "0.5D * mate_eff * ast"),
        ("ft_part", "coalesce((1D - ft_miss_sq) * 0.4D * fta, 0D)"),
        ("orb_part", "orb * orb_weight * team_play_pct"),
        ("orb_keep", "1D - try_divide(t_orb, team_scposs) * orb_weight * team_play_pct"),
        ("fgx_poss", "(att - made) * (1D - 1.07D * team_orb_pct)"),
        ("ftx_poss", ftx),
        ("fg_part", "coalesce(made * self_share, 0D)"),
        ("pprod_fg", "coalesce(2D * (made + 0.5D * fg3) * self_share, 0D)"),
        ("pprod_ast", "try_divide(t_made - made + 0.5D * (t_fg3 - fg3), t_made - made)"
                      " * mate_eff * ast"),
        ("pprod_orb", "try_divide(orb_part * t_pts, team_scposs)"),
        ("sc_poss", "(fg_part + ast_part + ft_part) * orb_keep + orb_part"),
        ("pprod", "(pprod_fg + pprod_ast + ft) * orb_keep + pprod_orb"),
        ("tot_poss", "sc_poss + fgx_poss + ftx_poss + tov"),
        ("off_rating", _r2("coalesce(100D * try_divide(pprod, tot_poss), 0D)")),
    ]


def with_player_terms(ctx: DataFrame, variant: str = LEGACY) -> DataFrame:
    """Every line and player term on the game context, in one projection."""
    return with_terms(
        ctx, line_terms(variant) + defensive_player_terms(variant) + offensive_player_terms(variant)
    )


# ---------------------------------------------------------------- four factors

def four_factor_terms() -> list[tuple[str, str]]:
    """Dean Oliver's four factors of a team-game: shooting (effective FG%,
    every make counted, threes weighted 1.5), turnovers per play, offensive
    rebound rate against the opponent's defensive boards, and free throws
    made per field-goal attempt."""
    return [
        ("efg_pct", "try_divide(t_made + 0.5D * t_fg3, t_att)"),
        ("tov_pct", "try_divide(t_tov, t_att + 0.44D * t_fta + t_tov)"),
        ("orb_pct", "try_divide(t_orb, t_orb + o_drb)"),
        ("ft_rate", "try_divide(t_ft, t_att)"),
    ]
