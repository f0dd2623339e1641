SELECT floor(lat * 1000)::BIGINT AS cell_lat, floor(lon * 1000)::BIGINT AS cell_lon,
    hour(make_timestamp(epoch_us(ts)))::INT AS hour_of_day,
    count(*) AS n_reports, count(DISTINCT dev_id) AS n_devices, avg(speed) AS mean_speed,
    count(*) FILTER (speed = 0) AS n_stopped,
    count(*) FILTER (speed > speed_limit + 10) AS n_speeding
FROM ${parts/located_reports}
WHERE speed IS NOT NULL
GROUP BY ALL
