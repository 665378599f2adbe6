-- Double- and triple-doubles per matched player, season and phase.
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_date, player_id,
        CASE WHEN player_id = -1 THEN team ELSE '' END,
        CASE WHEN player_id = -1 THEN player_name ELSE '' END
      ORDER BY line_id) AS rn
    FROM box_scores) WHERE rn = 1
),
n AS (
  SELECT season, phase, player_id,
    (CASE WHEN assists >= 10 THEN 1 ELSE 0 END) + (CASE WHEN blocks >= 10 THEN 1 ELSE 0 END)
    + (CASE WHEN points_scored >= 10 THEN 1 ELSE 0 END) + (CASE WHEN total_rebounds >= 10 THEN 1 ELSE 0 END)
    + (CASE WHEN steals >= 10 THEN 1 ELSE 0 END) AS n
  FROM lines WHERE player_id <> -1
)
SELECT season, phase, player_id, COUNT(*) FILTER (WHERE n >= 2) AS doubles,
  COUNT(*) FILTER (WHERE n >= 3) AS triples
FROM n GROUP BY season, phase, player_id
