-- Registry documents with repeated emails or keys, or malformed keys.
SELECT doc_id, email,
  COUNT(*) OVER (PARTITION BY email) > 1 AS dup_email,
  COUNT(*) OVER (PARTITION BY lower(trim(email))) > 1 AS dup_email_folded,
  COUNT(*) OVER (PARTITION BY api_key) > 1 AS dup_key,
  NOT COALESCE(regexp_full_match(api_key, '[A-Za-z0-9]{30,40}'), FALSE) AS bad_shape
FROM api_keys
