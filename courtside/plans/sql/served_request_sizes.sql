-- Lines served by each valid nightly request for its date.
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_date, player_id,
        CASE WHEN player_id = -1 THEN team ELSE '' END,
        CASE WHEN player_id = -1 THEN player_name ELSE '' END
      ORDER BY line_id) AS rn
    FROM box_scores) WHERE rn = 1
),
per_date AS (SELECT game_date, COUNT(*) AS n_lines FROM lines GROUP BY game_date),
req AS (
  SELECT request_id, TRY_CAST(regexp_extract(params, '^date=(\d{4}-\d{2}-\d{2})$', 1) AS DATE) AS game_date
  FROM api_requests
  WHERE route = '/nightly' AND regexp_matches(params, '^date=\d{4}-\d{2}-\d{2}$')
    AND api_key IN (SELECT api_key FROM api_keys WHERE api_key IS NOT NULL)
)
SELECT r.request_id, r.game_date, CAST(COALESCE(p.n_lines, 0) AS BIGINT) AS n_lines
FROM req r LEFT JOIN per_date p USING (game_date)
WHERE r.game_date IS NOT NULL
