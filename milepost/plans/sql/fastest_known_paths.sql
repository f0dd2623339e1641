WITH RECURSIVE steps AS ${parts/road_links}, links AS (
    SELECT a, b, min(duration) AS duration FROM steps WHERE duration > 0 GROUP BY a, b
), trips AS (
    SELECT trip_id, arg_min(a, segment_no) AS origin, arg_max(b, segment_no) AS node,
        sum(duration) AS planned_s
    FROM steps GROUP BY trip_id
), reached(origin, node, total) USING KEY (origin, node) AS (
    SELECT DISTINCT origin, origin, 0::DOUBLE FROM trips
    UNION ALL
    SELECT r.origin, b, min(r.total + duration)
    FROM reached r JOIN links ON a = r.node
    LEFT JOIN recurring.reached known ON known.origin = r.origin AND known.node = b
    WHERE known.total IS NULL OR r.total + duration < known.total
    GROUP BY r.origin, b
)
SELECT trip_id, planned_s, total AS fastest_s FROM trips LEFT JOIN reached USING (origin, node)
