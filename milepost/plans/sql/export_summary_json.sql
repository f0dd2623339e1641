WITH spelled AS (
    SELECT dev_id, ts, route_hash,
        CASE
            WHEN avg_temperature IS NOT NULL THEN 'food'
            WHEN avg_vibration IS NOT NULL THEN 'valuable'
            ELSE 'generic'
        END AS kind,
        coalesce(round(
            COLUMNS('^(avg_|min_|max_|delta_sum|speed_limit)')::VARCHAR::DECIMAL(38, 20), 2
        )::VARCHAR, 'null'),
        coalesce(to_json(
            COLUMNS('^(count|alarm|collision|is_pirate|status|device_name)$')
        )::VARCHAR, 'null')
    FROM (SELECT dev_id, ts, route_hash, payload.* FROM summaries)
)
SELECT dev_id, ts, route_hash, kind,
    printf('{"avg_speed": %s, "count": %s, "delta_sum": %s, "speed_limit": %s, ',
        avg_speed, count, delta_sum, speed_limit)
    || CASE kind
        WHEN 'food' THEN printf('"avg_humidity": %s, "avg_pressure": %s, "avg_temperature": %s, ',
            avg_humidity, avg_pressure, avg_temperature)
        WHEN 'valuable' THEN printf('"collision": %s, "alarm": %s, "avg_vibration": %s, ',
            collision, alarm, avg_vibration)
        ELSE ''
    END
    || if(kind = 'generic',
        printf('"max_speed": %s, "min_speed": %s, ', max_speed, min_speed),
        printf('"min_speed": %s, "max_speed": %s, ', min_speed, max_speed))
    || printf('"avg_consumption": %s, "min_consumption": %s, "max_consumption": %s, ',
        avg_consumption, min_consumption, max_consumption)
    || printf('"status": %s, "device_name": %s, "is_pirate": %s}', status, device_name, is_pirate)
        AS summary_json
FROM spelled
