SELECT trip_id, sample_no, dev_id, 'd' AS tag, ts, device_name, device_type, status,
    speed, speed_limit, delta_distance, origin AS route_start, destination AS route_end,
    {'avg': avg_speed, 'min': min_speed, 'max': max_speed} AS speed_stats,
    {'avg': avg_consumption, 'min': min_consumption, 'max': max_consumption} AS consumption_stats,
    (SELECT sensors FROM telemetry WHERE false) AS sensors
FROM ${samples_to_reports}
JOIN (SELECT DISTINCT trip_id, sample_no, speed_limit FROM gps_samples) USING (trip_id, sample_no)
JOIN ${parts/route_totals} USING (trip_id)
JOIN devices USING (dev_id)
