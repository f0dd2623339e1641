WITH book AS ${geocode_addresses}, legs AS (
    SELECT trip_id, (i - 1)::INT AS leg_no,
        waypoints[i] AS from_address, waypoints[i + 1] AS to_address
    FROM (SELECT *, unnest(range(1, len(waypoints))) AS i FROM route_plans)
)
SELECT legs.*, a.lat AS from_lat, a.lon AS from_lon, b.lat AS to_lat, b.lon AS to_lon,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS direct_km
FROM legs LEFT JOIN book a ON a.address = from_address LEFT JOIN book b ON b.address = to_address
