SELECT id AS dev_id, name AS device_name, kind AS device_type, times[1] AS created_at
FROM ${parts/replayed_registries}
WHERE entity = 'device'
