SELECT dev_id, count(*) FILTER (connected) AS n_online,
    count(*) FILTER (NOT connected) AS n_offline, count(*) FILTER (connected IS NULL) AS n_unseen,
    max((epoch_us(ingest_ts) - epoch_us(t.ts)) / 1e6) FILTER (NOT connected) AS max_offline_wait_s
FROM telemetry t
ASOF LEFT JOIN (SELECT * FROM ${parts/connection_log} WHERE next_ts IS DISTINCT FROM ts) e
    ON t.dev_id = e.username AND t.ts >= e.ts
GROUP BY dev_id
