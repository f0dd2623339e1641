WITH reports AS (
    SELECT *, ingest_ts AS moment, [epoch_us(ingest_ts), seq] AS turn, false AS relayed
    FROM telemetry
)
SELECT * EXCLUDE (n_relayed) FROM ${parts/summarized_windows}
