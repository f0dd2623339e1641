WITH stored AS (
    SELECT 'raw' AS table_name, dev_id, make_timestamptz(ts_unix * 1000000) AS ts, '' AS route_hash,
        tag, payload AS raw_payload
    FROM ${parts/raw_rows}
    UNION ALL BY NAME
    SELECT 'summaries' AS table_name, dev_id, ts, route_hash, tag,
        payload.count, payload.delta_sum, payload.max_speed
    FROM summaries
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, dev_id) AS of_device,
        count(*) OVER (PARTITION BY table_name, route_hash) AS of_route
    FROM stored
), requests(request) AS (VALUES ('time'), ('device'), ('tag'), ('route'))
SELECT table_name, request, counted.* EXCLUDE (table_name, of_device, of_route)
FROM counted, requests
QUALIFY CASE request
    WHEN 'time' THEN ts >= '2025-03-08 12:00:00+00' AND ts < '2025-03-09 09:00:00+00'
    WHEN 'device' THEN ts >= '2025-03-04 00:00:00+00' AND ts < '2025-03-09 18:00:00+00'
        AND dev_id = first(dev_id) OVER (PARTITION BY table_name ORDER BY of_device DESC, dev_id)
    WHEN 'tag' THEN tag = 'evt'
    ELSE table_name = 'summaries' AND route_hash
        = first(route_hash) OVER (PARTITION BY table_name ORDER BY of_route DESC, route_hash)
END
