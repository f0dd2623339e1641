SELECT utc_day, device_type,
    row_number() OVER (
        PARTITION BY utc_day, device_type ORDER BY speeding_windows DESC, n_windows, dev_id
    )::INT AS place,
    dev_id, device_name, speeding_windows, n_windows, speeding_windows / n_windows AS speeding_share
FROM (
    SELECT make_timestamp(epoch_us(ts))::DATE AS utc_day, dev_id, device_name,
        coalesce(device_type, 'unknown') AS device_type,
        count(*) FILTER (payload.is_pirate) AS speeding_windows, count(*) AS n_windows
    FROM summaries JOIN devices USING (dev_id)
    GROUP BY ALL
)
WHERE speeding_windows > 0
QUALIFY place <= 10
