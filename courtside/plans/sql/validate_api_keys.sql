-- Every request flagged by whether its key equals a registered key exactly.
SELECT r.request_id, r.requested_at, r.api_key, r.route,
  r.api_key IN (SELECT api_key FROM api_keys WHERE api_key IS NOT NULL) IS TRUE AS valid
FROM api_requests r
