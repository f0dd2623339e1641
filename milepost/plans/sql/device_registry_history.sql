WITH turns AS (
    SELECT id AS dev_id, step, alive, name, kind, change_id, states.op, ts
    FROM ${parts/registry_states} states LEFT JOIN registry_changes USING (change_id)
    WHERE states.entity = 'device'
    QUALIFY if(alive, [name, kind], NULL)
        IS DISTINCT FROM lag(if(alive, [name, kind], NULL)) OVER (PARTITION BY id ORDER BY step)
), versions AS (
    SELECT dev_id, count(*) FILTER (alive) OVER life AS version_no,
        name AS device_name, kind AS device_type, change_id,
        ts AS valid_from, lead(ts) OVER life AS valid_to, lead(op) OVER life AS closed_by
    FROM turns
    WINDOW life AS (PARTITION BY dev_id ORDER BY step)
    QUALIFY alive
)
SELECT versions.*, count(seq) AS n_reports
FROM versions LEFT JOIN telemetry ON telemetry.dev_id = versions.dev_id
    AND ingest_ts >= coalesce(valid_from, '-infinity') AND ingest_ts < coalesce(valid_to, 'infinity')
GROUP BY ALL
