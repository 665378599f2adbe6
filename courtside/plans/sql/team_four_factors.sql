-- The four factors of every paired team-game.
{_player_metric_terms}
SELECT game_date, team, opponent, phase,
  (t_made + 0.5 * t_fg3) / NULLIF(t_att, 0) AS efg_pct,
  t_tov / NULLIF(t_att + 0.44 * t_fta + t_tov, 0) AS tov_pct,
  t_orb / NULLIF(t_orb + o_drb, 0) AS orb_pct,
  t_ft / NULLIF(t_att, 0) AS ft_rate
FROM pair
