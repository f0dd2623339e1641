SELECT * FROM ${parts/raw_rows} backlog
WHERE NOT EXISTS (
    SELECT 1 FROM telemetry t
    WHERE t.dev_id = backlog.dev_id AND floor(epoch(t.ts))::BIGINT = backlog.ts_unix)
