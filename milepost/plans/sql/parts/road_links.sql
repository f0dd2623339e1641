SELECT trip_id, segment_no, duration,
    [round(points[1].lat * 1e6), round(points[1].lon * 1e6)]::BIGINT[] AS a,
    [round(points[-1].lat * 1e6), round(points[-1].lon * 1e6)]::BIGINT[] AS b
FROM ${parts/route_steps}
WHERE len(points) > 0
