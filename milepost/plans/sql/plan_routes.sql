WITH book AS (
    SELECT * FROM ${geocode_addresses} WHERE lat IS NOT NULL
), totals AS ${parts/route_totals}, checked AS (
    SELECT trip_id, waypoints, CASE
        WHEN coalesce(len(waypoints), 0) < 2 THEN 'too_few_waypoints'
        WHEN trip_id IN (
            SELECT trip_id FROM (SELECT trip_id, unnest(waypoints) AS address FROM route_plans)
            ANTI JOIN book USING (address)) THEN 'not_geocoded'
        WHEN trip_id NOT IN (SELECT trip_id FROM totals) THEN 'no_route'
        ELSE 'ok'
    END AS outcome
    FROM route_plans
), good AS (
    SELECT trip_id, a.lat AS from_lat, a.lon AS from_lon, b.lat AS to_lat, b.lon AS to_lon,
        n_segments, n_stops, km AS distance_km, duration AS duration_s,
        if(origin IS NULL, NULL, left(sha256(concat(
            coalesce(origin.lat, 0), ',', coalesce(origin.lon, 0), ';',
            coalesce(destination.lat, 0), ',', coalesce(destination.lon, 0))), 16)) AS route_hash
    FROM checked JOIN totals USING (trip_id)
    JOIN book a ON a.address = waypoints[1] JOIN book b ON b.address = waypoints[-1]
    WHERE outcome = 'ok'
)
SELECT * EXCLUDE (waypoints) FROM checked LEFT JOIN good USING (trip_id)
