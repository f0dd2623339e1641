SELECT dev_id, seq, ts, device_name, status, speed, pos.lat, pos.lon,
    count(*) OVER (PARTITION BY dev_id) AS n_reports
FROM telemetry
WHERE epoch_us(ts) - epoch_us(ingest_ts) <= 300000000
QUALIFY row_number() OVER (PARTITION BY dev_id ORDER BY ts DESC, seq DESC) = 1
