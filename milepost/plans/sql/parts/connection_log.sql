SELECT *, routing_key = 'connection.created' AS connected,
    lag(routing_key = 'connection.created', 1, false) OVER in_order AS was_connected,
    lead(ts) OVER in_order AS next_ts
FROM connection_events
WHERE username IS NOT NULL AND routing_key IN ('connection.created', 'connection.closed')
WINDOW in_order AS (PARTITION BY username ORDER BY ts, seq)
