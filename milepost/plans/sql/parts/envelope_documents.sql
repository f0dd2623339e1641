SELECT *, record -> '$.payloadJson' AS doc
FROM (SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS record FROM envelopes)
WHERE starts_with(topic, 'j-data-') AND json_type(record) = 'OBJECT'
