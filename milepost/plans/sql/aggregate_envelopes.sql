WITH reports AS (
    SELECT *, ingest_ts AS moment, seq AS turn, false AS relayed
    FROM ${parts/envelope_reports}
)
SELECT * EXCLUDE (n_relayed) REPLACE (coalesce(tag, '') AS tag) FROM ${parts/summarized_windows}
