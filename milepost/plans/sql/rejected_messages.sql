SELECT seq, reason, reason IN ('device', 'fields') AS ingested, topic, payload
FROM (
    SELECT *, CASE
        WHEN NOT good_topic THEN 'topic'
        WHEN NOT good_json THEN 'json'
        WHEN dev_id = 'unknown' THEN 'device'
        WHEN (json_type(doc, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(doc, '$.speed_limit') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(doc, '$.device_type') = 'VARCHAR'
            AND json_type(doc, '$.start') = 'OBJECT'
            AND json_type(doc, '$.end') = 'OBJECT') IS NOT TRUE THEN 'fields'
    END AS reason
    FROM ${parts/screened_ingress} WHERE NOT relayed
)
WHERE reason IS NOT NULL
