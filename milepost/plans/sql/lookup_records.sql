WITH asked AS (
    SELECT entity || '_id' AS lookup, target_id AS lookup_key
    FROM registry_changes WHERE entity IN ('device', 'account')
    UNION
    SELECT 'account_name', username FROM api_requests
), records(lookup, lookup_key, record_id, record_name, record_kind) AS (
    SELECT 'device_id', dev_id, dev_id, device_name, device_type FROM devices
    UNION ALL
    SELECT 'account_id', account_id, account_id, username, account_role FROM accounts
    UNION ALL
    SELECT 'account_name', username, account_id, username, account_role FROM accounts
)
SELECT lookup, lookup_key, record_id IS NOT NULL AS is_found, record_id, record_name, record_kind
FROM asked LEFT JOIN records USING (lookup, lookup_key)
WHERE lookup_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup, lookup_key ORDER BY record_id) = 1
