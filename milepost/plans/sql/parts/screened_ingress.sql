WITH pooled AS (
    SELECT seq, topic, payload, ingest_ts, false AS relayed FROM messages
    UNION ALL
    SELECT request_id, message_topic, payload, ingest_ts, true
    FROM ${relay_publishes} WHERE outcome = 'accepted'
), parsed AS (
    SELECT *, string_split(topic, '/') AS levels,
        (CASE WHEN json_valid(payload) THEN payload END)::JSON AS doc
    FROM pooled
), checked AS (
    SELECT *,
        len(levels) = 4 AND levels[1] = 'j' AND levels[2] = 'data' AS good_topic,
        coalesce(json_type(doc) IN ('OBJECT', 'NULL'), false) AS good_json,
        if(json_type(doc, '$.ts') IN ('BIGINT', 'UBIGINT'),
            try_cast(doc ->> '$.ts' AS BIGINT), NULL) AS stated
    FROM parsed
)
SELECT *, levels[3] AS dev_id, levels[4] AS tag,
    if(stated BETWEEN 0 AND 253402300799, stated, floor(epoch(ingest_ts))::BIGINT) AS ts_unix
FROM checked
