SELECT trip_id, edge_no, point_no::INT AS point_no,
    from_lat + (to_lat - from_lat) * point_no / n AS lat,
    from_lon + (to_lon - from_lon) * point_no / n AS lon,
    arrival_s - travel_s + travel_s * point_no / n AS offset_s,
    if(point_no = 0, 0, length_km / n) AS step_km
FROM (
    SELECT *, greatest(floor(travel_s / 0.1), 1)::BIGINT AS n,
        unnest(generate_series(0, n)) AS point_no
    FROM ${edge_schedule}
)
