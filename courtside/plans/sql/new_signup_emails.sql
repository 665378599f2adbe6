-- Sign-up emails not yet registered (exact match), with request counts.
SELECT email, COUNT(*) AS n_requests FROM signup_requests
WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM api_keys WHERE email IS NOT NULL)
GROUP BY email
