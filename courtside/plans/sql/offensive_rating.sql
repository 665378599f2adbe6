-- Offensive rating with game score, usage and effective FG%.
{_player_metric_terms}
SELECT id, game_score, usage_rate, eff_fg_pct,
  round_even(COALESCE(100 * pprod / NULLIF(sc_poss + fgx_poss + ftx_poss + tov, 0), 0.0) * 100, 0) / 100 AS off_rating
FROM m
