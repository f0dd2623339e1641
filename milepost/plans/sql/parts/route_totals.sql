SELECT trip_id, count(segment_no) AS n_segments, count(*) FILTER (is_stop) AS n_stops,
    coalesce(sum(metres), 0) / 1000 AS km, coalesce(sum(duration), 0) AS duration,
    first(points[1] ORDER BY segment_no) FILTER (len(points) > 0) AS origin,
    last(points[-1] ORDER BY segment_no) FILTER (len(points) > 0) AS destination
FROM ${parts/routed_plans} LEFT JOIN ${parts/route_steps} USING (trip_id)
GROUP BY trip_id
