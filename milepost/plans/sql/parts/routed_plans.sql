SELECT trip_id, json_extract(doc, '$.routes[0].legs[*]') AS legs
FROM (SELECT trip_id, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM route_plans)
WHERE (doc ->> '$.code') = 'Ok' AND json_type(doc, '$.routes[0]') = 'OBJECT'
