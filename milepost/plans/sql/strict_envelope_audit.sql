WITH rules(prefix, device_type, known) AS (VALUES
    ('', NULL, ['ts_unix', 'ts', 'dev_id', 'tag', 'payloadJson']),
    ('payloadJson.', NULL, [
        'ts', 'speed', 'speed_limit', 'speed_stats', 'position', 'device_name', 'device_type',
        'device_id', 'status', 'sensors', 'start', 'end', 'instant_consumption',
        'consumption_stats', 'delta_distance']),
    ('payloadJson.position.', NULL, ['lat', 'lon']),
    ('payloadJson.start.', NULL, ['lat', 'lon']),
    ('payloadJson.end.', NULL, ['lat', 'lon']),
    ('payloadJson.sensors.', 'food',
        ['temperature', 'humidity', 'pressure', 'rear_hatch_open', 'front_hatch_open']),
    ('payloadJson.sensors.', 'valuable',
        ['alarm', 'vibration', 'collision', 'rear_hatch_open', 'front_hatch_open'])
)
SELECT DISTINCT seq, prefix || name AS path, topic
FROM (
    SELECT seq, topic, prefix, known, unnest(json_keys(record, rtrim('$.' || prefix, '.'))) AS name
    FROM ${parts/envelope_documents}, rules
    WHERE device_type IS NULL OR device_type = (doc ->> '$.device_type')
)
WHERE NOT list_contains(known, name)
