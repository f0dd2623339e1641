SELECT table_name, utc_day, utc_day < DATE '2025-03-07' AS expired,
    count(*) AS rows_before, if(expired, 0, count(*)) AS rows_after
FROM (
    SELECT 'telemetry' AS table_name, make_timestamp(epoch_us(ts))::DATE AS utc_day FROM telemetry
    UNION ALL
    SELECT 'summaries', make_timestamp(epoch_us(ts))::DATE FROM summaries
)
GROUP BY table_name, utc_day
