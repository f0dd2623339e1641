WITH marked AS (
    SELECT *, (
        route_start = lag(route_start) OVER in_order AND route_end = lag(route_end) OVER in_order
        AND (epoch_us(ts) - lag(epoch_us(ts)) OVER in_order) / 1e6 <= 120
    ) IS NOT TRUE AS starts
    FROM telemetry
    WHERE route_start.lat + route_start.lon + route_end.lat + route_end.lon IS NOT NULL
    WINDOW in_order AS (PARTITION BY dev_id ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY dev_id ORDER BY ts, seq) AS run FROM marked
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, dev_id,
    any_value(left(sha256(concat(
        coalesce(route_start.lat, 0), ',', coalesce(route_start.lon, 0), ';',
        coalesce(route_end.lat, 0), ',', coalesce(route_end.lon, 0))), 16)) AS route_hash,
    min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_reports,
    coalesce(sum(delta_distance), 0) AS distance_km, max(speed) AS top_speed,
    bool_or((status = 'arrived') IS TRUE) AS arrived
FROM numbered
GROUP BY dev_id, run
