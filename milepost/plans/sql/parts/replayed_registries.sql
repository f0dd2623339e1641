SELECT * FROM ${parts/registry_states}
QUALIFY step = max(step) OVER (PARTITION BY entity, id) AND alive
