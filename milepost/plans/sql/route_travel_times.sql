SELECT route_hash, count(*) AS n_trips, count(DISTINCT dev_id) AS n_devices, min(took) AS min_s,
    quantile_cont(took, 0.5) AS median_s, quantile_cont(took, 0.9) AS p90_s
FROM (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS took FROM ${split_trips})
WHERE arrived AND took > 0
GROUP BY route_hash
