SELECT t.seq AS alarm_seq, e.seq AS event_seq, dev_id, t.ts AS alarm_at, e.ts AS disconnected_at
FROM telemetry t JOIN connection_events e ON username = dev_id
WHERE device_type = 'valuable' AND sensors.alarm AND routing_key = 'connection.closed'
    AND abs(epoch_us(t.ts) - epoch_us(ingest_ts)) <= 86400000000
    AND epoch_us(e.ts) - epoch_us(t.ts) BETWEEN 0 AND 60000000
