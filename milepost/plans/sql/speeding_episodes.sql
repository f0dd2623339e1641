WITH marked AS (
    SELECT *, (
        lag(speed > speed_limit + 10) OVER in_order
        AND (epoch_us(ts) - lag(epoch_us(ts)) OVER in_order) / 1e6 <= 10
    ) IS NOT TRUE AS starts
    FROM telemetry
    WHERE speed IS NOT NULL AND speed_limit IS NOT NULL
    WINDOW in_order AS (PARTITION BY dev_id ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY dev_id ORDER BY ts, seq) AS run FROM marked
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, dev_id,
    min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_reports,
    max(speed - speed_limit) AS max_excess, coalesce(sum(delta_distance), 0) AS distance_km
FROM numbered
WHERE speed > speed_limit + 10
GROUP BY dev_id, run
