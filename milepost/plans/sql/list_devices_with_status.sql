SELECT dev_id, device_name, device_type, created_at, connected IS TRUE AS connected,
    last_connection, last_disconnection, coalesce(last_ip, '') AS last_ip
FROM devices LEFT JOIN ${track_connectivity} USING (dev_id)
