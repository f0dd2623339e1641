SELECT seq, dev_id, status AS last_status, ingest_ts AS last_heard,
    ingest_ts + INTERVAL 120 SECONDS AS alert_at
FROM telemetry
QUALIFY status IS DISTINCT FROM 'arrived' AND alert_at < coalesce(
    lead(ingest_ts) OVER (PARTITION BY dev_id ORDER BY ingest_ts, seq), max(ingest_ts) OVER ())
