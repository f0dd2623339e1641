WITH RECURSIVE triggers AS MATERIALIZED (
    SELECT seq, 'speeding' AS kind, dev_id, ts, ingest_ts
    FROM telemetry WHERE speed > speed_limit + 10
    UNION ALL
    SELECT seq, 'alarm', dev_id, ts, ingest_ts
    FROM telemetry WHERE device_type = 'valuable' AND sensors.alarm
    UNION ALL
    SELECT seq, 'collision', dev_id, ts, ingest_ts
    FROM telemetry WHERE device_type = 'valuable' AND sensors.collision
), alerts AS (
    SELECT *, 1::BIGINT AS alert_no FROM triggers
    QUALIFY seq = min(seq) OVER (PARTITION BY dev_id, kind)
    UNION ALL
    SELECT t.*, alert_no + 1
    FROM alerts a JOIN triggers t ON t.dev_id = a.dev_id AND t.kind = a.kind AND t.seq > a.seq
    WHERE epoch_us(t.ingest_ts) - epoch_us(a.ingest_ts) >= 60000000
    QUALIFY t.seq = min(t.seq) OVER (PARTITION BY t.dev_id, t.kind)
)
SELECT * FROM alerts
