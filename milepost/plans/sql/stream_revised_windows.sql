SELECT dev_id, ts_unix, route_hash, count, delta_sum, is_pirate, status FROM ${window_summaries}
