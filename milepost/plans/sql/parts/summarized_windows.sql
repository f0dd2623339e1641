-- Summarizes `reports`, which have a `moment` to window by and a `turn` to order by.
WITH used AS (
    SELECT *, floor(epoch(moment) / 10)::BIGINT * 10 + 10 AS window_end
    FROM reports
    WHERE dev_id <> 'unknown' AND speed IS NOT NULL AND speed_limit IS NOT NULL
        AND device_type IS NOT NULL AND route_start IS NOT NULL AND route_end IS NOT NULL
), framed AS (
    SELECT *,
        first_value(used) OVER whole AS opening,
        last_value(used) OVER whole AS closing,
        CASE
            WHEN bool_or(device_type = 'food' AND sensors IS NOT NULL) OVER whole THEN 'food'
            WHEN bool_or(device_type = 'valuable' AND sensors IS NOT NULL) OVER whole
                THEN 'valuable'
            ELSE 'generic'
        END AS kind
    FROM used
    WINDOW whole AS (
        PARTITION BY dev_id, window_end ORDER BY turn
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT dev_id, window_end AS ts_unix,
    any_value(left(sha256(concat(
        coalesce(opening.route_start.lat, 0), ',', coalesce(opening.route_start.lon, 0), ';',
        coalesce(opening.route_end.lat, 0), ',', coalesce(opening.route_end.lon, 0))), 16))
        AS route_hash,
    any_value(opening.tag) AS tag,
    any_value(opening.device_name) AS device_name,
    any_value(opening.speed_limit) AS speed_limit,
    count(*) AS count,
    coalesce(sum(delta_distance), 0) AS delta_sum,
    coalesce(any_value(closing.speed_stats.avg), 0) AS avg_speed,
    coalesce(any_value(closing.speed_stats.min), 0) AS min_speed,
    coalesce(any_value(closing.speed_stats.max), 0) AS max_speed,
    coalesce(any_value(closing.consumption_stats.avg), 0) AS avg_consumption,
    coalesce(any_value(closing.consumption_stats.min), 0) AS min_consumption,
    coalesce(any_value(closing.consumption_stats.max), 0) AS max_consumption,
    any_value(closing.status) AS status,
    bool_or(speed > speed_limit + 10) AS is_pirate,
    kind,
    if(kind = 'food', coalesce(sum(reading.temperature), 0) / count(*), NULL) AS avg_temperature,
    if(kind = 'food', coalesce(sum(reading.humidity), 0) / count(*), NULL) AS avg_humidity,
    if(kind = 'food', coalesce(sum(reading.pressure), 0) / count(*), NULL) AS avg_pressure,
    if(kind = 'valuable', coalesce(sum(reading.vibration), 0) / count(*), NULL) AS avg_vibration,
    if(kind = 'valuable', bool_or(reading.alarm IS TRUE), NULL) AS alarm,
    if(kind = 'valuable', bool_or(reading.collision IS TRUE), NULL) AS collision,
    count(*) FILTER (relayed) AS n_relayed
FROM (SELECT *, if(device_type = kind, sensors, NULL) AS reading FROM framed)
GROUP BY dev_id, window_end, kind
