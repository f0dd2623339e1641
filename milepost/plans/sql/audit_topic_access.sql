SELECT request_id, username, routing_key, is_user,
    if(is_user OR contains(routing_key, username), 'allow', 'deny') AS verdict,
    username <> '' AND list_contains(string_split(replace(routing_key, '.', '/'), '/'), username)
        AS exact_match,
    verdict = 'allow' AND NOT is_user AND NOT exact_match AS loose_grant
FROM (
    SELECT DISTINCT request_id, coalesce(r.username, '') AS username,
        coalesce(routing_key, '') AS routing_key,
        EXISTS (SELECT 1 FROM accounts a WHERE a.username = coalesce(r.username, '')) AS is_user
    FROM api_requests r WHERE endpoint = 'auth/topic'
)
