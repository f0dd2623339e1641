WITH counting AS (
    SELECT DISTINCT trip_id, epoch_us(ts) AS moment, lat, lon
    FROM gps_samples WHERE lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY sample_no = max(sample_no) OVER (PARTITION BY trip_id, ts)
), ticks AS (
    SELECT DISTINCT trip_id, (moment // 2000000 + ahead) * 2000000 AS tick
    FROM counting, range(0, 17) t(ahead)
)
SELECT t.trip_id, tick // 1000000 AS ts_unix,
    a.lat + (b.lat - a.lat) * (tick - a.moment) / greatest(b.moment - a.moment, 1) AS lat,
    a.lon + (b.lon - a.lon) * (tick - a.moment) / greatest(b.moment - a.moment, 1) AS lon,
    tick <> a.moment AS interpolated
FROM ticks t
ASOF JOIN counting a ON t.trip_id = a.trip_id AND tick >= a.moment
ASOF JOIN counting b ON t.trip_id = b.trip_id AND tick <= b.moment
WHERE b.moment - a.moment <= 30000000
