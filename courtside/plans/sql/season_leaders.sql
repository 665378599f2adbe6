-- Top ten scorers by points per game per season and phase (at least ten games).
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_date, player_id,
        CASE WHEN player_id = -1 THEN team ELSE '' END,
        CASE WHEN player_id = -1 THEN player_name ELSE '' END
      ORDER BY line_id) AS rn
    FROM box_scores) WHERE rn = 1
),
p AS (
  SELECT season, phase, player_id,
    COUNT(*) FILTER (WHERE minutes_played > 0) AS games,
    CAST(COALESCE(SUM(points_scored), 0) AS BIGINT) AS points
  FROM lines WHERE player_id <> -1 GROUP BY season, phase, player_id
),
r AS (
  SELECT *, points / games AS ppg,
    row_number() OVER (PARTITION BY season, phase ORDER BY points / games DESC, points DESC, player_id) AS rank
  FROM p WHERE games >= 10
)
SELECT season, phase, CAST(rank AS INTEGER) AS rank, player_id, games, points, ppg FROM r WHERE rank <= 10
