SELECT trip_id, segment_no, leg_no, street,
    if(duration > 0, metres / duration * 3.6, 0) AS speed_kmh, is_stop,
    len(points)::INT AS n_points, points[1].lat AS start_lat, points[1].lon AS start_lon,
    points[-1].lat AS end_lat, points[-1].lon AS end_lon
FROM ${parts/route_steps}
