WITH heard AS (
    SELECT dev_id, last(t ORDER BY ts, seq) AS latest,
        last(pos ORDER BY ts, seq) FILTER (pos.lat IS NOT NULL AND pos.lon IS NOT NULL) AS place,
        count(*) AS n, sum(delta_distance) AS km
    FROM telemetry t GROUP BY dev_id
)
SELECT dev_id, device_name, connected IS TRUE AS connected, latest.ts AS last_ts, latest.status,
    latest.speed, place.lat, place.lon, coalesce(n, 0) AS n_reports, coalesce(km, 0) AS distance_km
FROM devices LEFT JOIN heard USING (dev_id) LEFT JOIN ${track_connectivity} USING (dev_id)
