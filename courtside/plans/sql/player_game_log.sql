-- Every paired line of a matched player with its advanced stats.
{_player_metric_terms}
SELECT m.id, m.player_id, l.season, m.phase, m.game_date, m.team, m.opponent, m.mp AS minutes,
  m.pts AS points, m.game_score, m.usage_rate, m.eff_fg_pct,
  round_even(COALESCE(100 * m.pprod / NULLIF(m.sc_poss + m.fgx_poss + m.ftx_poss + m.tov, 0), 0.0) * 100, 0) / 100 AS off_rating,
  m.def_rating
FROM m JOIN lines l ON m.game_date = l.game_date AND m.player_id = l.player_id
  AND m.team = l.team AND m.player_name = l.player_name
WHERE m.player_id <> -1
