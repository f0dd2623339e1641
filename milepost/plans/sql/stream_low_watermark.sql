WITH reports AS (
    SELECT dev_id, floor(epoch(ingest_ts) / 10)::BIGINT * 10 + 10 AS tick,
        floor(epoch(ts) / 10)::BIGINT * 10 + 10 AS window_end,
        floor(epoch(least(ts, ingest_ts)))::BIGINT AS progress
    FROM telemetry
), ticks AS (
    SELECT tick, count(*) AS n_rows FROM reports GROUP BY tick
), heard AS (
    SELECT DISTINCT dev_id, tick, max(progress) OVER (PARTITION BY dev_id ORDER BY tick) AS progress
    FROM reports
), active AS (
    SELECT ticks.tick, n_rows, dev_id, max(progress) AS progress
    FROM ticks JOIN heard ON heard.tick <= ticks.tick AND heard.tick > ticks.tick - 120
    GROUP BY ALL
), marks AS (
    SELECT tick, n_rows, count(*) AS n_active, first(dev_id ORDER BY progress, dev_id) AS slowest,
        max(min(progress) - 5) OVER (ORDER BY tick) AS watermark
    FROM active GROUP BY tick, n_rows
), steps AS (
    SELECT *, lag(watermark, 1, -(2 ** 62)::BIGINT) OVER (ORDER BY tick) AS previous FROM marks
), judged AS (
    SELECT *, window_end <= previous AS is_late FROM reports JOIN steps USING (tick)
), windows AS (
    SELECT DISTINCT dev_id, window_end FROM judged WHERE NOT is_late
)
SELECT tick AS tick_unix, n_rows, n_active, slowest AS slowest_dev_id, watermark AS watermark_unix,
    (SELECT count(*) FROM judged WHERE is_late AND judged.tick = steps.tick) AS n_late,
    (SELECT count(*) FROM windows WHERE window_end > previous AND window_end <= watermark) AS n_closed
FROM steps
