WITH filters AS (
    SELECT topic_filter, ends_with(topic_filter, '#') AS open_ended,
        list_filter(string_split(topic_filter, '/'), lambda level: level <> '#') AS wanted
    FROM unnest([
        'j/data/+/+', 'j/data/+/d', 'j/data/#', 'j/up/+', 'j/up/+/#', '+/+/+/evt', 'j/dn/#', '#'
    ]) f(topic_filter)
), received AS (
    SELECT topic_filter, topic, payload
    FROM filters, (SELECT *, string_split(topic, '/') AS levels FROM messages)
    WHERE if(open_ended, len(levels) >= len(wanted), len(levels) = len(wanted))
        AND len(list_filter(wanted, lambda level, i: level NOT IN ('+', levels[i]))) = 0
        AND NOT (starts_with(topic, '$') AND topic_filter[1] IN ('+', '#'))
)
SELECT topic_filter, count(topic) AS n_messages, count(DISTINCT topic) AS n_topics,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM filters LEFT JOIN received USING (topic_filter)
GROUP BY topic_filter
