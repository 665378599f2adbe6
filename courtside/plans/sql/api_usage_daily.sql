-- Requests per (day, key as sent) with validity and distinct client addresses.
WITH v AS (
  SELECT *, COALESCE(api_key IN (SELECT api_key FROM api_keys WHERE api_key IS NOT NULL), FALSE) AS valid
  FROM api_requests
)
SELECT CAST(requested_at AS DATE) AS day, api_key, valid, COUNT(*) AS n_requests,
  COUNT(DISTINCT client_ip) AS n_clients
FROM v GROUP BY ALL
