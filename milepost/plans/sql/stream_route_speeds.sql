SELECT left(sha256(concat(
        coalesce(route_start.lat, 0), ',', coalesce(route_start.lon, 0), ';',
        coalesce(route_end.lat, 0), ',', coalesce(route_end.lon, 0))), 16) AS route_hash,
    to_timestamp((floor(epoch(ingest_ts) / 60) + ahead) * 60) AS window_end,
    count(*) AS n_reports, avg(speed) AS mean_speed, avg(speed / speed_limit) AS mean_ratio,
    count(*) FILTER (speed = 0) AS n_stopped
FROM telemetry, range(1, 6) m(ahead)
WHERE speed IS NOT NULL AND speed_limit > 0 AND route_start IS NOT NULL AND route_end IS NOT NULL
GROUP BY ALL
