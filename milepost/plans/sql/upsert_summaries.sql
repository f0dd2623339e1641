WITH fresh AS (
    SELECT *, to_timestamp(ts_unix) AS ts FROM ${aggregate_envelopes}
)
SELECT dev_id, ts, route_hash, 'kept' AS merge_result, tag, payload.count, payload.delta_sum,
    payload.max_speed, payload.status, payload.is_pirate, payload.avg_temperature
FROM summaries ANTI JOIN fresh USING (dev_id, ts, route_hash)
UNION ALL
SELECT dev_id, ts, route_hash, if(s.tag IS NULL, 'inserted', 'updated'),
    coalesce(s.tag, fresh.tag, ''), count, delta_sum, max_speed, status, is_pirate, avg_temperature
FROM fresh LEFT JOIN summaries s USING (dev_id, ts, route_hash)
