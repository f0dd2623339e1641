SELECT dev_id, ts_unix, count(*) AS count, coalesce(sum(delta_distance), 0) AS delta_sum,
    bool_or((speed > speed_limit + 10) IS TRUE) AS is_pirate
FROM (SELECT *, floor(epoch(ts) / 10)::BIGINT * 10 + 10 AS ts_unix FROM telemetry)
WHERE ingest_ts < to_timestamp(ts_unix + 5)
GROUP BY dev_id, ts_unix
