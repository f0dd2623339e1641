WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY seq) - 1 AS topic_offset,
        max(ingest_ts) OVER (ORDER BY seq) AS reached
    FROM envelopes
)
SELECT seq, topic, topic_offset,
    min(reached) OVER (PARTITION BY topic) >= TIMESTAMPTZ '2025-03-08 08:00:00+00' AS new_topic,
    if(reached < TIMESTAMPTZ '2025-03-09 08:00:00+00', 1, 2) AS run_no, body
FROM marked WHERE starts_with(topic, 'j-data-')
QUALIFY reached >= TIMESTAMPTZ '2025-03-08 08:00:00+00'
