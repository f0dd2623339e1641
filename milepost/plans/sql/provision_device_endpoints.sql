SELECT dev_id, unnest(['insecure', 'secure']) AS mqtt_mode,
    coalesce(device_name, '') AS device_name, coalesce(device_type, '') AS device_type,
    'broker.example' AS mqtt_host, unnest([1883, 8883]) AS mqtt_port
FROM devices
