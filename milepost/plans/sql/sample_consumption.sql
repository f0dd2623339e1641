SELECT trip_id, sample_no, device_type, CASE WHEN is_last OR speed <= 0 THEN 0 ELSE
    (5 + 60.7 / speed + 5 * ln(greatest(speed, 80) / 80))
    * CASE status WHEN 'accelerating' THEN 1.3 WHEN 'slowing' THEN 0.5 ELSE 1 END
    * CASE device_type
        WHEN 'valuable' THEN 1.3 WHEN 'food' THEN 1.1
        WHEN 'private_transport' THEN 1.0 WHEN 'public_transport' THEN 1.8 ELSE 0
    END
END AS consumption
FROM ${parts/moving_samples} LEFT JOIN devices USING (dev_id)
