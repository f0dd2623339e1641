WITH RECURSIVE reports AS MATERIALIZED (
    SELECT *, sum(changed::INT) OVER (PARTITION BY dev_id ORDER BY seq) AS stretch
    FROM (
        SELECT seq, dev_id, ingest_ts, status, delta_distance,
            lag([status]) OVER (PARTITION BY dev_id ORDER BY seq) IS DISTINCT FROM [status]
                AS changed
        FROM telemetry
    )
), passed AS (
    SELECT seq, dev_id, ingest_ts, status, stretch FROM reports WHERE changed
    UNION ALL
    SELECT min(r.seq), r.dev_id, arg_min(r.ingest_ts, r.seq), r.status, r.stretch
    FROM passed p JOIN reports r ON r.dev_id = p.dev_id AND r.stretch = p.stretch AND r.seq > p.seq
    WHERE epoch_us(r.ingest_ts) - epoch_us(p.ingest_ts) > 2000000
    GROUP BY r.dev_id, r.status, r.stretch
)
SELECT p.seq, p.dev_id, p.ingest_ts, p.status,
    count(*) AS n_merged, coalesce(sum(delta_distance), 0) AS delta_distance
FROM reports r ASOF JOIN passed p ON r.dev_id = p.dev_id AND r.seq <= p.seq
GROUP BY ALL
