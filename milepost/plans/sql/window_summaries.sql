WITH reports AS (
    SELECT *, ts AS moment, [epoch_us(ts), seq] AS turn, false AS relayed
    FROM telemetry
)
SELECT * EXCLUDE (n_relayed) FROM ${parts/summarized_windows}
