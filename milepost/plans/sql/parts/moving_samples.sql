SELECT *, CASE
    WHEN is_last THEN 'arrived'
    WHEN speed = 0 THEN 'stopped'
    WHEN NOT abs(speed - previous_speed) > 0.05 * speed THEN 'driving'
    WHEN speed > previous_speed THEN 'accelerating'
    ELSE 'slowing'
END AS status
FROM (
    SELECT *, lag(speed, 1, 0) OVER along AS previous_speed,
        lead(sample_no) OVER along IS NULL AS is_last
    FROM (SELECT DISTINCT * FROM gps_samples WHERE speed IS NOT NULL)
    WINDOW along AS (PARTITION BY trip_id ORDER BY sample_no)
)
