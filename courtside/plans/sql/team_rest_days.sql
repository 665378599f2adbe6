-- Ratings of each team, season and phase by days since its previous game.
{_player_metric_terms}
SELECT r.season, t.phase, r.team, r.rest_bucket, COUNT(*) AS games,
  100 * SUM(t.t_pts) / NULLIF(SUM(t.game_poss), 0) AS off_rtg,
  100 * SUM(t.o_pts) / NULLIF(SUM(t.game_poss), 0) AS def_rtg
FROM team2 t JOIN (
  SELECT game_date, team, season,
    CASE WHEN before IS NULL THEN 'first' WHEN date_diff('day', before, game_date) >= 4 THEN '4+'
      ELSE CAST(date_diff('day', before, game_date) AS VARCHAR) END AS rest_bucket
  FROM (
    SELECT *, lag(game_date) OVER (PARTITION BY team, season ORDER BY game_date) AS before
    FROM (
      SELECT DISTINCT game_date, team,
        CAST(year(game_date) - CASE WHEN month(game_date) >= 10 THEN 0 ELSE 1 END AS INTEGER) AS season
      FROM lines))
) r ON t.game_date = r.game_date AND t.team = r.team
WHERE t.game_poss IS NOT NULL
GROUP BY r.season, t.phase, r.team, r.rest_bucket
