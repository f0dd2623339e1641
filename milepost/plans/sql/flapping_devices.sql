SELECT username, max(burst) AS peak_burst, first(ts ORDER BY burst DESC, ts) AS peak_at,
    count(*) AS n_disconnects
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY username ORDER BY epoch_us(ts) RANGE 299999999 PRECEDING) AS burst
    FROM ${parts/connection_log}
    WHERE NOT connected
)
GROUP BY username
HAVING peak_burst >= 3
