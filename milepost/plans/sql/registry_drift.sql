WITH heard AS (
    SELECT dev_id, arg_max(device_name, seq) AS reported_name,
        arg_max(device_type, seq) AS reported_type, count(*) AS n
    FROM telemetry GROUP BY dev_id
)
SELECT dev_id,
    CASE
        WHEN devices.dev_id IS NULL THEN 'unregistered'
        WHEN n IS NULL THEN 'silent'
        WHEN reported_type IS NOT NULL AND reported_type IS DISTINCT FROM device_type
            THEN 'type_differs'
        WHEN reported_name IS NOT NULL AND reported_name IS DISTINCT FROM device_name
            THEN 'name_differs'
        ELSE 'ok'
    END AS finding,
    device_name AS registered_name, device_type AS registered_type, reported_name, reported_type,
    coalesce(n, 0) AS n_reports
FROM devices FULL JOIN heard USING (dev_id)
