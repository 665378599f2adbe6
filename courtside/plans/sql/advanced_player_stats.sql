-- The advanced stats table under the stored formulas.
{_player_metric_terms}
SELECT id, game_date, team, opponent, player_name, stops, stop_pct AS stops_pct, team_def_rating,
  def_rating, game_score, usage_rate, eff_fg_pct,
  round_even(COALESCE(100 * pprod / NULLIF(sc_poss + fgx_poss + ftx_poss + tov, 0), 0.0) * 100, 0) / 100 AS off_rating
FROM m
