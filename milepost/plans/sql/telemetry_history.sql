SELECT request, seq, dev_id, tag, ts, status, speed, pos.lat, pos.lon
FROM (
    SELECT 'slice' AS request, * FROM telemetry
    WHERE ts >= '2025-03-05 06:00:00+00' AND ts < '2025-03-07 18:00:00+00'
    UNION ALL
    SELECT 'tag', * FROM telemetry
    WHERE ts >= '2025-03-04 00:00:00+00' AND ts < '2025-03-09 00:00:00+00' AND tag = 'evt'
    UNION ALL
    SELECT 'device', * FROM telemetry
    WHERE ts >= '2025-03-03 00:00:00+00' AND ts < '2025-03-10 00:00:00+00' AND tag = 'd'
        AND dev_id = (SELECT dev_id FROM telemetry GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
)
