-- Season totals per player, team, season and phase.
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_date, player_id,
        CASE WHEN player_id = -1 THEN team ELSE '' END,
        CASE WHEN player_id = -1 THEN player_name ELSE '' END
      ORDER BY line_id) AS rn
    FROM box_scores) WHERE rn = 1
)
SELECT season, phase, team, player_id, player_name,
  COUNT(*) FILTER (WHERE minutes_played > 0) AS games,
  CAST(COALESCE(SUM(minutes_played), 0) AS BIGINT) AS minutes,
  CAST(COALESCE(SUM(points_scored), 0) AS BIGINT) AS points,
  CAST(COALESCE(SUM(total_rebounds), 0) AS BIGINT) AS rebounds,
  CAST(COALESCE(SUM(assists), 0) AS BIGINT) AS assists,
  CAST(COALESCE(SUM(steals), 0) AS BIGINT) AS steals,
  CAST(COALESCE(SUM(blocks), 0) AS BIGINT) AS blocks,
  CAST(COALESCE(SUM(turnovers), 0) AS BIGINT) AS turnovers,
  COALESCE(SUM(points_scored), 0) / NULLIF(COUNT(*) FILTER (WHERE minutes_played > 0), 0) AS ppg
FROM lines GROUP BY season, phase, team, player_id, player_name
