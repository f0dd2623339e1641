WITH reports AS ${parts/located_reports}, sightings AS (
    SELECT * FROM reports QUALIFY seq = max(seq) OVER (PARTITION BY dev_id, ts)
), questions AS (
    SELECT alarm.seq, alarm.ts, alarm.lat, alarm.lon, other.dev_id
    FROM reports alarm JOIN (SELECT DISTINCT dev_id FROM reports) other
        ON other.dev_id <> alarm.dev_id
    WHERE device_type = 'valuable' AND sensors.alarm
), candidates AS (
    SELECT q.seq AS alarm_seq, q.dev_id, s.ts AS seen_at, epoch_us(q.ts) - epoch_us(s.ts) AS age,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(s.lat - q.lat) / 2), 2)
            + cos(radians(q.lat)) * cos(radians(s.lat))
            * pow(sin(radians(s.lon - q.lon) / 2), 2))) AS distance_km
    FROM questions q ASOF JOIN sightings s ON q.dev_id = s.dev_id AND q.ts >= s.ts
)
SELECT alarm_seq,
    row_number() OVER (PARTITION BY alarm_seq ORDER BY distance_km, dev_id)::INT AS place,
    dev_id, distance_km, seen_at
FROM candidates
WHERE distance_km <= 5 AND age <= 86400000000
QUALIFY place <= 3
