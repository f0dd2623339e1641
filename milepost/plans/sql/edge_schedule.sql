WITH edges AS (
    SELECT trip_id,
        (row_number() OVER (PARTITION BY trip_id ORDER BY segment_no, i) - 1)::INT AS edge_no,
        a.lat AS from_lat, a.lon AS from_lon, b.lat AS to_lat, b.lon AS to_lon,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS length_km,
        is_stop AND i = 1 AS is_stop,
        if(metres > 0 AND duration > 0, metres / duration * 3.6, 60) AS base
    FROM (
        SELECT * EXCLUDE (points), unnest(range(1, len(points))) AS i,
            unnest(points[:-2]) AS a, unnest(points[2:]) AS b
        FROM ${parts/route_steps} WHERE len(points) > 1
    )
), timed AS (
    SELECT * EXCLUDE (base), base / CASE
        WHEN is_stop THEN 3
        WHEN lag(is_stop) OVER (PARTITION BY trip_id ORDER BY edge_no) THEN 2
        ELSE 1
    END AS speed_kmh
    FROM edges
)
SELECT *, length_km / speed_kmh * 3600 AS travel_s,
    sum(travel_s) OVER (PARTITION BY trip_id ORDER BY edge_no) AS arrival_s
FROM timed
