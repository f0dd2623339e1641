WITH marked AS (
    SELECT *, (
        lag(sensors.temperature) OVER in_order > 4
        AND (epoch_us(ts) - lag(epoch_us(ts)) OVER in_order) / 1e6 <= 60
    ) IS NOT TRUE AS starts,
        (lead(epoch_us(ts)) OVER in_order - epoch_us(ts)) / 1e6 AS to_next
    FROM telemetry
    WHERE device_type = 'food' AND sensors.temperature IS NOT NULL
    WINDOW in_order AS (PARTITION BY dev_id ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY dev_id ORDER BY ts, seq) AS run FROM marked
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, dev_id, min(ts) AS started_at,
    count(*) AS n_readings, max(sensors.temperature) AS peak_temperature,
    sum(if(to_next <= 60, to_next, 0)) AS warm_s,
    sum(if(to_next <= 60, to_next, 0) * (sensors.temperature - 4)) AS degree_seconds,
    bool_or((sensors.rear_hatch_open OR sensors.front_hatch_open) IS TRUE) AS hatch_opened
FROM numbered
WHERE sensors.temperature > 4
GROUP BY dev_id, run
