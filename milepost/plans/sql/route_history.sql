WITH period AS (
    SELECT * FROM summaries WHERE ts >= '2025-03-04 00:00:00+00' AND ts < '2025-03-10 00:00:00+00'
), ranked AS (
    SELECT route_hash, row_number() OVER (ORDER BY count(*) DESC, route_hash)::INT AS route_rank
    FROM period GROUP BY route_hash
)
SELECT route_hash, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, route_rank,
    count(*) AS n_windows, count(DISTINCT dev_id) AS n_devices,
    coalesce(sum(payload.delta_sum), 0) AS distance_km, avg(payload.avg_speed) AS mean_speed
FROM period JOIN ranked USING (route_hash)
WHERE route_rank <= 10
GROUP BY ALL
