WITH spans AS (
    SELECT username AS dev_id, connected, epoch_us(ts) AS since,
        epoch_us(coalesce(next_ts, (SELECT max(ts) FROM connection_events))) AS till
    FROM ${parts/connection_log}
    WHERE username IN (SELECT dev_id FROM devices)
), online AS (
    SELECT dev_id, day_no,
        sum(least(till, (day_no + 1) * 86400000000) - greatest(since, day_no * 86400000000)) / 1e6
            AS online_s
    FROM spans, unnest(generate_series(since // 86400000000, till // 86400000000)) d(day_no)
    WHERE connected
    GROUP BY ALL
)
SELECT dev_id, DATE '1970-01-01' + day_no::INT AS utc_day, online_s,
    (SELECT count(*) FROM spans s
     WHERE s.dev_id = online.dev_id AND NOT connected AND since // 86400000000 = day_no)
        AS n_disconnects
FROM online
WHERE online_s > 0
