SELECT ['day_type', 'day', 'type', 'all'][grouping(utc_day, device_type) + 1] AS grain,
    utc_day, device_type, count(DISTINCT dev_id) AS n_devices, count(*) AS n_windows,
    coalesce(sum(payload.delta_sum), 0) AS distance_km, max(payload.max_speed) AS top_speed,
    count(*) FILTER (payload.is_pirate) AS speeding_windows,
    count(*) FILTER (payload.alarm OR payload.collision) AS incident_windows
FROM (
    SELECT dev_id, payload, make_timestamp(epoch_us(ts))::DATE AS utc_day,
        coalesce(device_type, 'unknown') AS device_type
    FROM summaries LEFT JOIN devices USING (dev_id)
)
GROUP BY CUBE (utc_day, device_type)
HAVING count(*) > 0
