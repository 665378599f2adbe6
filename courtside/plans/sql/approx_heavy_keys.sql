-- Keys sending at least 1% of a day's requests (exact counts).
WITH k AS (
  SELECT CAST(requested_at AS DATE) AS day, api_key, COUNT(*) AS est_requests
  FROM api_requests WHERE api_key IS NOT NULL GROUP BY ALL
),
t AS (SELECT day, SUM(est_requests) AS total FROM k GROUP BY day)
SELECT k.day, k.api_key, k.est_requests FROM k JOIN t USING (day) WHERE k.est_requests >= 0.01 * t.total
