WITH marked AS (
    SELECT *, (
        (epoch_us(ts) - lag(epoch_us(ts)) OVER in_order) / 1e6 <= 60
    ) IS NOT TRUE AS starts
    FROM telemetry
    WHERE device_type = 'valuable' AND (sensors.alarm OR sensors.collision)
    WINDOW in_order AS (PARTITION BY dev_id ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY dev_id ORDER BY ts, seq) AS run FROM marked
), incidents AS (
    SELECT first(seq ORDER BY ts, seq) AS first_seq, dev_id,
        min(ts) AS started_at, max(ts) AS ended_at,
        first(pos.lat ORDER BY ts, seq) AS lat, first(pos.lon ORDER BY ts, seq) AS lon,
        count(*) AS n_reports, bool_or(sensors.alarm IS TRUE) AS alarm,
        bool_or(sensors.collision IS TRUE) AS collision, max(sensors.vibration) AS max_vibration
    FROM numbered
    GROUP BY dev_id, run
)
SELECT *, (
    SELECT max(speed) FROM telemetry t
    WHERE t.dev_id = incidents.dev_id AND epoch_us(started_at) - epoch_us(ts) BETWEEN 1 AND 30000000
) AS speed_before
FROM incidents
