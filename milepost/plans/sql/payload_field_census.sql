WITH objects AS MATERIALIZED (
    SELECT seq, topic, doc FROM ${parts/screened_ingress}
    WHERE NOT relayed AND json_type(doc) = 'OBJECT'
), top_level AS MATERIALIZED (
    SELECT seq, topic, m.key AS name, m.type AS kind, m.value AS content
    FROM objects, json_each(doc) m
), found AS (
    SELECT seq, topic, name, kind FROM top_level
    UNION ALL
    SELECT seq, topic, name || '.' || m.key, m.type
    FROM (SELECT * FROM top_level WHERE kind = 'OBJECT'), json_each(content) m
)
SELECT name AS path,
    CASE
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string'
        ELSE lower(kind)
    END AS json_type,
    count(DISTINCT seq) AS n_messages, count(DISTINCT topic) AS n_topics, min(seq) AS first_seq
FROM found
GROUP BY ALL
