WITH pairs AS (
    SELECT trip_id, (epoch_us(ts) - lag(epoch_us(ts)) OVER along) / 1e6 AS elapsed,
        (speed - lag(speed) OVER along) / 3.6 / elapsed AS rate
    FROM (SELECT DISTINCT * FROM gps_samples WHERE speed >= 0)
    WINDOW along AS (PARTITION BY trip_id ORDER BY sample_no)
)
SELECT trip_id, count(*) AS n_pairs,
    count(*) FILTER (rate > 2.942) AS n_harsh_accelerations,
    count(*) FILTER (rate < -2.942) AS n_harsh_brakings,
    max(rate) AS max_acceleration, min(rate) AS min_acceleration
FROM pairs WHERE elapsed > 0
GROUP BY trip_id
