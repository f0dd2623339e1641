SELECT request_id, outcome,
    if(outcome = 'accepted', 'j/data/' || username || '/' || tag, NULL) AS message_topic,
    if(outcome = 'accepted', coalesce(body, ''), NULL) AS payload,
    ts AS ingest_ts
FROM (
    SELECT DISTINCT *, CASE
        WHEN coalesce(username, '') = '' THEN 'no_username'
        WHEN username NOT IN (SELECT dev_id FROM devices) THEN 'unregistered'
        WHEN topic IS DISTINCT FROM 'data' THEN 'topic_not_allowed'
        WHEN coalesce(tag, '') = '' THEN 'no_tag'
        ELSE 'accepted'
    END AS outcome
    FROM api_requests WHERE endpoint = 'publish'
)
