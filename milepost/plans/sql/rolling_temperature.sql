SELECT seq, dev_id, ts, sensors.temperature, count(*) OVER recent AS n_readings,
    avg(sensors.temperature) OVER recent AS mean_temperature,
    min(sensors.temperature) OVER recent AS min_temperature,
    max(sensors.temperature) OVER recent AS max_temperature
FROM telemetry
WHERE device_type = 'food' AND sensors.temperature IS NOT NULL
WINDOW recent AS (PARTITION BY dev_id ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING)
