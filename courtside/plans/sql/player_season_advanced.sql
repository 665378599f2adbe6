-- Minutes-weighted season averages of advanced stats per matched player.
{_player_metric_terms},
rated AS (
  SELECT m.*, l.season,
    round_even(COALESCE(100 * pprod / NULLIF(sc_poss + fgx_poss + ftx_poss + tov, 0), 0.0) * 100, 0) / 100 AS off_rating
  FROM m JOIN lines l ON m.game_date = l.game_date AND m.player_id = l.player_id
    AND m.team = l.team AND m.player_name = l.player_name
)
SELECT season, phase, player_id,
  COUNT(*) FILTER (WHERE mp > 0) AS games,
  CAST(COALESCE(SUM(mp) FILTER (WHERE mp > 0), 0) AS BIGINT) AS minutes,
  SUM(def_rating * mp) FILTER (WHERE mp > 0 AND def_rating IS NOT NULL)
    / NULLIF(SUM(mp) FILTER (WHERE mp > 0 AND def_rating IS NOT NULL), 0) AS def_rating,
  SUM(off_rating * mp) FILTER (WHERE mp > 0 AND off_rating IS NOT NULL)
    / NULLIF(SUM(mp) FILTER (WHERE mp > 0 AND off_rating IS NOT NULL), 0) AS off_rating,
  SUM(usage_rate * mp) FILTER (WHERE mp > 0 AND usage_rate IS NOT NULL)
    / NULLIF(SUM(mp) FILTER (WHERE mp > 0 AND usage_rate IS NOT NULL), 0) AS usage_rate,
  SUM(game_score * mp) FILTER (WHERE mp > 0 AND game_score IS NOT NULL)
    / NULLIF(SUM(mp) FILTER (WHERE mp > 0 AND game_score IS NOT NULL), 0) AS game_score
FROM rated WHERE player_id <> -1
GROUP BY season, phase, player_id
