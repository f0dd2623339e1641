WITH own AS (
    SELECT dev_id, route_hash, device_type, sum(payload.delta_sum) AS km,
        sum(payload.delta_sum * payload.avg_consumption) AS used
    FROM summaries JOIN devices USING (dev_id)
    WHERE payload.delta_sum > 0 AND payload.avg_consumption IS NOT NULL AND device_type IS NOT NULL
    GROUP BY ALL
)
SELECT own.dev_id, own.route_hash, own.device_type, own.km AS distance_km,
    own.used / own.km AS consumption,
    count(peer.dev_id) AS n_peers, sum(peer.used) / sum(peer.km) AS peer_consumption
FROM own LEFT JOIN own peer ON peer.route_hash = own.route_hash
    AND peer.device_type = own.device_type AND peer.dev_id <> own.dev_id
GROUP BY ALL
