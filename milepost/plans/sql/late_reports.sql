SELECT dev_id, count(*) AS n_reports,
    count(*) FILTER (disorder > 0) AS n_out_of_order,
    count(*) FILTER (disorder > 5) AS n_late,
    max(disorder) AS max_disorder_s, max(delay) AS max_lag_s, median(delay) AS median_lag_s
FROM (
    SELECT dev_id, (epoch_us(ingest_ts) - epoch_us(ts)) / 1e6 AS delay,
        greatest((max(epoch_us(ts)) OVER earlier - epoch_us(ts)) / 1e6, 0) AS disorder
    FROM telemetry
    WINDOW earlier AS (
        PARTITION BY dev_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY dev_id
