WITH marked AS (
    SELECT *, (lag(is_open) OVER in_order) IS NOT TRUE AS starts,
        lead(ts) OVER in_order AS next_ts
    FROM (
        SELECT *, unnest(['rear', 'front']) AS hatch,
            unnest([sensors.rear_hatch_open, sensors.front_hatch_open]) AS is_open
        FROM telemetry WHERE device_type IN ('food', 'valuable')
    )
    WHERE is_open IS NOT NULL
    WINDOW in_order AS (PARTITION BY dev_id, hatch ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY dev_id, hatch ORDER BY ts, seq) AS run FROM marked
)
SELECT hatch, first(seq ORDER BY ts, seq) AS first_seq, dev_id, min(ts) AS opened_at,
    last(next_ts ORDER BY ts, seq) AS closed_at,
    first((status = 'arrived') IS TRUE ORDER BY ts, seq) AS at_arrival,
    bool_or((speed > 0) IS TRUE) AS moved
FROM numbered
WHERE is_open
GROUP BY dev_id, hatch, run
