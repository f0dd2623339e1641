WITH planned AS (
    SELECT trip_id, km AS planned_km, duration AS planned_s
    FROM route_plans LEFT JOIN ${parts/route_totals} USING (trip_id)
), driven AS (
    SELECT trip_id, coalesce(sum(step_km), 0) AS driven_km,
        (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS driven_s
    FROM (SELECT DISTINCT * FROM gps_samples) LEFT JOIN ${step_distances} USING (trip_id, sample_no)
    GROUP BY trip_id
)
SELECT trip_id,
    CASE
        WHEN planned.trip_id IS NULL THEN 'trace_only'
        WHEN driven.trip_id IS NULL THEN 'plan_only'
        ELSE 'both'
    END AS presence,
    planned_km, planned_s, driven_km, driven_s, driven_s / nullif(planned_s, 0) AS time_ratio
FROM planned FULL JOIN driven USING (trip_id)
