WITH reports AS ${parts/located_reports}, nearest AS (
    SELECT seq, first(address ORDER BY km, address) AS address
    FROM (
        SELECT seq, address, 2 * 6371 * asin(sqrt(
            pow(sin(radians(s.lat - r.lat) / 2), 2)
            + cos(radians(r.lat)) * cos(radians(s.lat))
            * pow(sin(radians(s.lon - r.lon) / 2), 2))) AS km
        FROM reports r JOIN ${geocode_addresses} s
            ON s.lat BETWEEN r.lat - 0.0005 AND r.lat + 0.0005
    )
    WHERE km <= 0.05
    GROUP BY seq
), marked AS (
    SELECT *, (
        address = lag(address) OVER in_order
        AND (epoch_us(ts) - lag(epoch_us(ts)) OVER in_order) / 1e6 <= 600
    ) IS NOT TRUE AS starts
    FROM reports LEFT JOIN nearest USING (seq)
    WINDOW in_order AS (PARTITION BY dev_id ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY dev_id ORDER BY ts, seq) AS run FROM marked
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, dev_id, address,
    min(ts) AS entered_at, max(ts) AS left_at, count(*) AS n_reports,
    bool_or((speed = 0) IS TRUE) AS halted
FROM numbered
WHERE address IS NOT NULL
GROUP BY dev_id, address, run
