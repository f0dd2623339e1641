WITH reports AS (
    SELECT *, ts AS moment, [epoch_us(ts), relayed::INT, seq] AS turn
    FROM ${parts/ingress_reports}
)
SELECT * FROM ${parts/summarized_windows}
