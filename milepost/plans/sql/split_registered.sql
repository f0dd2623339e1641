SELECT seq, sender AS dev_id, d.dev_id IS NOT NULL AS admitted, d.device_type
FROM (
    SELECT seq, if(good_topic, dev_id, NULL) AS sender
    FROM ${parts/screened_ingress} WHERE NOT relayed
) LEFT JOIN devices d ON d.dev_id = sender
