WITH moves AS (
    SELECT dev_id, ts,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(lat - was.lat) / 2), 2)
            + cos(radians(was.lat)) * cos(radians(lat))
            * pow(sin(radians(lon - was.lon) / 2), 2))) AS km,
        km > 300 * (elapsed + 1) / 3600 AS is_jump
    FROM (
        SELECT *, lag(pos) OVER in_order AS was,
            (epoch_us(ts) - lag(epoch_us(ts)) OVER in_order) / 1e6 AS elapsed
        FROM ${parts/located_reports}
        WINDOW in_order AS (PARTITION BY dev_id ORDER BY ts, seq)
    )
)
SELECT dev_id, count(km) AS n_moves, count(*) FILTER (is_jump) AS n_jumps,
    max(km) FILTER (is_jump) AS longest_jump_km, min(ts) FILTER (is_jump) AS first_jump_at
FROM moves
GROUP BY dev_id
HAVING n_jumps > 0
