SELECT to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start,
    count(*) FILTER (connected AND NOT was_connected) AS came_online,
    count(*) FILTER (was_connected AND NOT connected) AS went_offline,
    last(online ORDER BY ts, seq) AS online_at_end, max(online) AS peak_online
FROM (
    SELECT *, sum(connected::INT - was_connected::INT) OVER (ORDER BY ts, seq)::BIGINT AS online
    FROM ${parts/connection_log}
)
GROUP BY ALL
