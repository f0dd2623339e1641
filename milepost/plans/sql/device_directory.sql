SELECT row_number() OVER (ORDER BY coalesce(device_name, ''), dev_id) AS place,
    coalesce(device_name, '') AS __text, dev_id AS __value
FROM devices
