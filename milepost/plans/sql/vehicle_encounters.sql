WITH positions AS (
    SELECT dev_id, lat, lon, floor(epoch(ts) / 10)::BIGINT * 10 + 10 AS window_end
    FROM ${parts/located_reports}
    QUALIFY row_number() OVER (PARTITION BY dev_id, window_end ORDER BY ts DESC, seq DESC) = 1
), pairs AS (
    SELECT a.dev_id AS dev_a, b.dev_id AS dev_b, window_end,
        1000 * 2 * 6371 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS metres
    FROM positions a JOIN positions b USING (window_end)
)
SELECT dev_a, dev_b, count(*) AS n_windows, min(window_end) AS first_unix,
    max(window_end) AS last_unix, min(metres) AS min_distance_m
FROM pairs
WHERE dev_a < dev_b AND metres <= 100
GROUP BY dev_a, dev_b
