WITH planar AS (
    SELECT trip_id, sample_no, 111195 * cos(radians(lat)) AS east,
        (from_lon - lon) * east AS x, (from_lat - lat) * 111195 AS y,
        (to_lon - from_lon) * east AS dx, (to_lat - from_lat) * 111195 AS dy
    FROM gps_samples JOIN ${edge_schedule} USING (trip_id)
    WHERE lat IS NOT NULL AND lon IS NOT NULL
), offsets AS (
    SELECT trip_id, sample_no, min(sqrt(pow(x + t * dx, 2) + pow(y + t * dy, 2))) AS metres
    FROM (
        SELECT *, if(dx = 0 AND dy = 0, 0,
            greatest(0, least(1, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS t
        FROM planar
    )
    GROUP BY trip_id, sample_no
)
SELECT trip_id, count(*) AS n_samples, avg(metres) AS mean_offset_m, max(metres) AS max_offset_m,
    count(*) FILTER (metres > 50) AS n_off_route,
    min(sample_no) FILTER (metres > 50) AS first_off_sample
FROM offsets
GROUP BY trip_id
