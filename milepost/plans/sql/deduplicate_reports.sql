SELECT dev_id, ts, seq, tag, ingest_ts, status, speed,
    count(*) OVER (PARTITION BY dev_id, ts) - 1 AS n_dropped
FROM telemetry
QUALIFY row_number() OVER (PARTITION BY dev_id, ts ORDER BY seq) = 1
