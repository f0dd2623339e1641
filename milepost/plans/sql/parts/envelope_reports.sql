SELECT seq, ingest_ts,
    if(json_type(record, '$.dev_id') = 'VARCHAR', record ->> '$.dev_id', NULL) AS dev_id,
    if(json_type(record, '$.tag') = 'VARCHAR', record ->> '$.tag', NULL) AS tag,
    if(json_type(record, '$.ts_unix') IN ('BIGINT', 'UBIGINT'),
        try_cast(record ->> '$.ts_unix' AS BIGINT), NULL) AS stated_unix,
    if(json_type(doc, '$.device_name') = 'VARCHAR', doc ->> '$.device_name', NULL) AS device_name,
    if(json_type(doc, '$.device_type') = 'VARCHAR', doc ->> '$.device_type', NULL) AS device_type,
    if(json_type(doc, '$.status') = 'VARCHAR', doc ->> '$.status', NULL) AS status,
    try_cast((doc -> '$.speed')::VARCHAR AS DOUBLE) AS speed,
    try_cast((doc -> '$.speed_limit')::VARCHAR AS DOUBLE) AS speed_limit,
    try_cast((doc -> '$.delta_distance')::VARCHAR AS DOUBLE) AS delta_distance,
    if(json_type(doc, '$.speed_stats') = 'OBJECT', {
        'avg': try_cast((doc -> '$.speed_stats.avg')::VARCHAR AS DOUBLE),
        'min': try_cast((doc -> '$.speed_stats.min')::VARCHAR AS DOUBLE),
        'max': try_cast((doc -> '$.speed_stats.max')::VARCHAR AS DOUBLE)
    }, NULL) AS speed_stats,
    if(json_type(doc, '$.consumption_stats') = 'OBJECT', {
        'avg': try_cast((doc -> '$.consumption_stats.avg')::VARCHAR AS DOUBLE),
        'min': try_cast((doc -> '$.consumption_stats.min')::VARCHAR AS DOUBLE),
        'max': try_cast((doc -> '$.consumption_stats.max')::VARCHAR AS DOUBLE)
    }, NULL) AS consumption_stats,
    if(json_type(doc, '$.position') = 'OBJECT', {
        'lat': try_cast((doc -> '$.position.lat')::VARCHAR AS DOUBLE),
        'lon': try_cast((doc -> '$.position.lon')::VARCHAR AS DOUBLE)
    }, NULL) AS pos,
    if(json_type(doc, '$.start') = 'OBJECT', {
        'lat': try_cast((doc -> '$.start.lat')::VARCHAR AS DOUBLE),
        'lon': try_cast((doc -> '$.start.lon')::VARCHAR AS DOUBLE)
    }, NULL) AS route_start,
    if(json_type(doc, '$.end') = 'OBJECT', {
        'lat': try_cast((doc -> '$.end.lat')::VARCHAR AS DOUBLE),
        'lon': try_cast((doc -> '$.end.lon')::VARCHAR AS DOUBLE)
    }, NULL) AS route_end,
    if(json_type(doc, '$.sensors') = 'OBJECT', {
        'temperature': try_cast((doc -> '$.sensors.temperature')::VARCHAR AS DOUBLE),
        'humidity': try_cast((doc -> '$.sensors.humidity')::VARCHAR AS DOUBLE),
        'pressure': try_cast((doc -> '$.sensors.pressure')::VARCHAR AS DOUBLE),
        'vibration': try_cast((doc -> '$.sensors.vibration')::VARCHAR AS DOUBLE),
        'alarm': (doc -> '$.sensors.alarm')::VARCHAR = 'true',
        'collision': (doc -> '$.sensors.collision')::VARCHAR = 'true'
    }, NULL) AS sensors
FROM ${parts/envelope_documents}
