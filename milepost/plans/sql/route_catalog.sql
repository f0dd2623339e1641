WITH routes AS (
    SELECT coalesce(route_start.lat, 0) AS start_lat, coalesce(route_start.lon, 0) AS start_lon,
        coalesce(route_end.lat, 0) AS end_lat, coalesce(route_end.lon, 0) AS end_lon,
        count(*) AS n_reports, count(DISTINCT dev_id) AS n_devices
    FROM telemetry
    WHERE route_start IS NOT NULL AND route_end IS NOT NULL
    GROUP BY ALL
), hashed AS (
    SELECT left(sha256(concat(start_lat, ',', start_lon, ';', end_lat, ',', end_lon)), 16)
        AS route_hash, *
    FROM routes
)
SELECT r.*,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(r.end_lat - r.start_lat) / 2), 2)
        + cos(radians(r.start_lat)) * cos(radians(r.end_lat))
        * pow(sin(radians(r.end_lon - r.start_lon) / 2), 2))) AS direct_km,
    back.route_hash AS return_hash
FROM hashed r LEFT JOIN hashed back
    ON back.start_lat = r.end_lat AND back.start_lon = r.end_lon
    AND back.end_lat = r.start_lat AND back.end_lon = r.start_lon
