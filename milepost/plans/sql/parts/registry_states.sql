WITH RECURSIVE changes AS (
    SELECT *, row_number() OVER (PARTITION BY entity, id ORDER BY change_id) AS step
    FROM (
        SELECT change_id, entity, op, entity = 'device' AND op = 'create' AS registers,
            if(registers, 'trk-' || left(sha256(change_id::VARCHAR), 16), target_id) AS id,
            if(registers, coalesce(new_name, ''), new_name) AS name,
            if(registers, coalesce(new_kind, ''), new_kind) AS kind,
            if(registers, [ts], []) AS times
        FROM registry_changes
    )
    WHERE id IS NOT NULL
), records AS (
    SELECT 'device' AS entity, dev_id AS id, device_name AS name, device_type AS kind,
        [created_at] AS times
    FROM devices
    UNION ALL
    SELECT 'account', account_id, username, account_role, [last_login, issued_at, expires_at]
    FROM accounts
), states AS (
    SELECT entity, id, 0::BIGINT AS step, times IS NOT NULL AS alive, name, kind, times
    FROM records FULL JOIN (SELECT DISTINCT entity, id FROM changes) USING (entity, id)
    UNION ALL
    SELECT s.entity, s.id, c.step,
        CASE op WHEN 'create' THEN true WHEN 'delete' THEN false ELSE alive END,
        CASE WHEN NOT alive THEN c.name WHEN op = 'update' THEN coalesce(c.name, s.name)
            ELSE s.name END,
        CASE WHEN NOT alive THEN c.kind WHEN op = 'update' THEN coalesce(c.kind, s.kind)
            ELSE s.kind END,
        if(alive, s.times, c.times)
    FROM states s JOIN changes c ON c.entity = s.entity AND c.id = s.id AND c.step = s.step + 1
)
SELECT states.*, change_id, op FROM states LEFT JOIN changes USING (entity, id, step)
