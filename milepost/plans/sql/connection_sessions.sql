SELECT first(seq ORDER BY ts, seq) AS open_seq, username, min(ts) AS opened_at,
    min(ts) FILTER (NOT connected) AS closed_at,
    (epoch_us(closed_at) - epoch_us(opened_at)) / 1e6 AS duration_s,
    count(*) FILTER (connected) AS n_connects
FROM (
    SELECT *, count(*) FILTER (connected AND NOT was_connected)
        OVER (PARTITION BY username ORDER BY ts, seq) AS session_no
    FROM ${parts/connection_log}
)
WHERE session_no > 0
GROUP BY username, session_no
