WITH requests(request, path) AS (
    VALUES ('low_battery', '$.battery'), ('altitude', '$.position.alt'),
        ('door_code', '$.sensors.door_code'), ('odd_speed', '$.speed'),
        ('alarm', '$.sensors.alarm'), ('no_clock', '$.ts')
), found AS (
    SELECT request, dev_id, ts_unix, seq, payload ->> path AS content,
        CASE coalesce(json_type(payload, path), 'ABSENT')
            WHEN 'ABSENT' THEN 'absent' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type,
        if(json_type = 'number', try_cast(content AS DOUBLE), NULL) AS number_value,
        if(json_type = 'string', content, NULL) AS text_value
    FROM ${parts/raw_rows}, requests
)
SELECT * EXCLUDE (content) FROM found
WHERE CASE request
    WHEN 'low_battery' THEN number_value < 50
    WHEN 'altitude' THEN number_value >= 100
    WHEN 'door_code' THEN json_type != 'absent'
    WHEN 'odd_speed' THEN json_type NOT IN ('absent', 'number')
    WHEN 'alarm' THEN json_type = 'boolean' AND content = 'true'
    WHEN 'no_clock' THEN json_type = 'absent' END
