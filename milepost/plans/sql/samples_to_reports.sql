WITH RECURSIVE samples AS MATERIALIZED (
    SELECT *, row_number() OVER along AS i,
        lag(if(lat + lon IS NULL, NULL, {'lat': lat, 'lon': lon}) IGNORE NULLS) OVER along AS was
    FROM ${parts/moving_samples} JOIN ${sample_consumption} USING (trip_id, sample_no)
    WINDOW along AS (PARTITION BY trip_id ORDER BY sample_no)
), reports AS (
    SELECT trip_id, 0::BIGINT AS after_i, i, ts, status FROM samples WHERE i = 1
    UNION ALL
    SELECT r.trip_id, r.i, min(s.i), arg_min(s.ts, s.i), arg_min(s.status, s.i)
    FROM reports r JOIN samples s ON s.trip_id = r.trip_id AND s.i > r.i
    WHERE s.status <> r.status OR epoch_us(s.ts) - epoch_us(r.ts) > 2000000
    GROUP BY r.trip_id, r.i
)
SELECT r.trip_id, max(sample_no) AS sample_no, arg_max(dev_id, s.i) AS dev_id, r.ts, r.status,
    arg_max(speed, s.i) AS speed, count(*) AS n_samples,
    avg(speed) AS avg_speed, min(speed) AS min_speed, max(speed) AS max_speed,
    avg(consumption) AS avg_consumption, min(consumption) AS min_consumption,
    max(consumption) AS max_consumption,
    coalesce(sum(2 * 6371 * asin(sqrt(
        pow(sin(radians(lat - was.lat) / 2), 2)
        + cos(radians(was.lat)) * cos(radians(lat))
        * pow(sin(radians(lon - was.lon) / 2), 2)))), 0) AS delta_distance
FROM reports r JOIN samples s ON s.trip_id = r.trip_id AND s.i > after_i AND s.i <= r.i
GROUP BY r.trip_id, r.i, r.ts, r.status
