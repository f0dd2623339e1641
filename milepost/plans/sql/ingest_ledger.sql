WITH judged AS (
    SELECT *, good_topic AND good_json AS is_accepted,
        row_number() OVER (PARTITION BY is_accepted, dev_id, ts_unix ORDER BY seq) = 1 AS is_first
    FROM ${parts/screened_ingress} WHERE NOT relayed
)
SELECT date_trunc('hour', ingest_ts) AS hour_start, count(*) AS n_received,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (NOT good_topic) AS n_bad_topic,
    count(*) FILTER (good_topic AND NOT good_json) AS n_bad_json,
    count(*) FILTER (is_accepted AND NOT is_first) AS n_repeated,
    count(*) FILTER (is_accepted AND is_first) AS n_stored,
    count(*) FILTER (is_accepted AND stated IS DISTINCT FROM ts_unix) AS n_restamped
FROM judged
GROUP BY hour_start
