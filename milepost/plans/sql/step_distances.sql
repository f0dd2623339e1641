WITH steps AS (
    SELECT *, lag(lat) OVER along AS last_lat, lag(lon) OVER along AS last_lon
    FROM (SELECT DISTINCT * FROM gps_samples WHERE lat IS NOT NULL AND lon IS NOT NULL)
    WINDOW along AS (PARTITION BY trip_id ORDER BY sample_no)
)
SELECT trip_id, sample_no,
    coalesce(2 * 6371 * asin(sqrt(
        pow(sin(radians(lat - last_lat) / 2), 2)
        + cos(radians(last_lat)) * cos(radians(lat))
        * pow(sin(radians(lon - last_lon) / 2), 2))), 0) AS step_km,
    sum(step_km) OVER (PARTITION BY trip_id ORDER BY sample_no) AS trip_km
FROM steps
