WITH reports AS (
    SELECT *, floor(epoch(ingest_ts) / 10)::BIGINT * 10 + 10 AS ts_unix FROM telemetry
), main AS (
    SELECT dev_id, ts_unix, status AS main_status, count(*) AS n_main
    FROM reports WHERE status IS NOT NULL
    GROUP BY dev_id, ts_unix, status
    QUALIFY row_number() OVER (PARTITION BY dev_id, ts_unix ORDER BY n_main DESC, min(seq)) = 1
)
SELECT dev_id, ts_unix, count(*) AS n_reports, count(DISTINCT status) AS n_statuses,
    main_status, n_main, list_sort(list(DISTINCT speed), 'DESC', 'NULLS LAST')[2] AS second_speed
FROM reports JOIN main USING (dev_id, ts_unix)
GROUP BY dev_id, ts_unix, main_status, n_main
