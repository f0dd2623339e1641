SELECT dev_id,
    unnest(['connected', 'last_connection', 'last_disconnection', 'last_ip']) AS field,
    unnest([
        connected::VARCHAR,
        coalesce(floor(epoch(last_connection)), 0)::BIGINT::VARCHAR,
        coalesce(floor(epoch(last_disconnection)), 0)::BIGINT::VARCHAR,
        last_ip
    ]) AS field_value
FROM ${track_connectivity}
