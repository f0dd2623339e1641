SELECT username,
    CASE
        WHEN username = '' THEN 'unknown'
        WHEN username IN (SELECT username FROM accounts) THEN 'user'
        WHEN username IN (SELECT dev_id FROM devices) THEN 'device'
        ELSE 'unknown'
    END AS principal,
    n_requests, first_ts, last_ts
FROM (
    SELECT coalesce(username, '') AS username, count(DISTINCT request_id) AS n_requests,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM api_requests WHERE endpoint = 'auth/user' GROUP BY 1
)
