WITH reports AS (
    SELECT *, ts AS moment, [epoch_us(ts), trip_id, sample_no] AS turn, false AS relayed
    FROM ${parts/trace_reports}
)
SELECT * EXCLUDE (n_relayed) FROM ${parts/summarized_windows}
