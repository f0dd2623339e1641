SELECT dev_id, route_hash, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_windows,
    coalesce(sum(payload.count), 0)::BIGINT AS n_reports,
    coalesce(sum(payload.delta_sum), 0) AS distance_km,
    max(payload.max_speed) AS top_speed,
    count(*) FILTER (payload.is_pirate) AS speeding_windows,
    count(*) FILTER (payload.alarm) AS alarm_windows,
    count(*) FILTER (payload.collision) AS collision_windows
FROM summaries
GROUP BY dev_id, route_hash
