WITH raw AS (
    SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY dev_id, ts ORDER BY seq) = 1
)
SELECT summary.dev_id, ts_unix, route_hash, count, is_pirate, count(seq) AS n_raw,
    arg_max(pos.lat, ts) FILTER (pos.lon IS NOT NULL) AS lat,
    arg_max(pos.lon, ts) FILTER (pos.lat IS NOT NULL) AS lon,
    max(speed) AS top_speed,
    arg_min(seq, ts) FILTER (speed > raw.speed_limit + 10) AS speeding_seq
FROM ${window_summaries} AS summary
LEFT JOIN raw ON raw.dev_id = summary.dev_id AND epoch(ts) >= ts_unix - 10 AND epoch(ts) < ts_unix
GROUP BY ALL
