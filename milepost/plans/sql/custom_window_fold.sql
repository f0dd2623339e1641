SELECT dev_id, ts_unix, count(*) AS n_reports, max(peak - speed) AS max_fall,
    first(speed ORDER BY ts, seq) AS first_speed, last(speed ORDER BY ts, seq) AS last_speed
FROM (
    SELECT *, max(speed) OVER (PARTITION BY dev_id, ts_unix ORDER BY ts, seq) AS peak
    FROM (SELECT *, floor(epoch(ts) / 10)::BIGINT * 10 + 10 AS ts_unix FROM telemetry)
    WHERE speed IS NOT NULL
)
GROUP BY dev_id, ts_unix
HAVING max_fall > 0
