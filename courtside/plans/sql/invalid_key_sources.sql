-- Client addresses sending unknown or missing keys.
WITH v AS (
  SELECT *, COALESCE(api_key IN (SELECT api_key FROM api_keys WHERE api_key IS NOT NULL), FALSE) AS valid
  FROM api_requests
)
SELECT client_ip, COUNT(*) AS n_invalid, COUNT(*) FILTER (WHERE api_key IS NULL) AS n_missing,
  COUNT(DISTINCT api_key) AS n_keys, MIN(requested_at) AS first_at, MAX(requested_at) AS last_at
FROM v WHERE NOT valid GROUP BY client_ip
