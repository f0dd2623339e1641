WITH legs AS (
    SELECT trip_id, generate_subscripts(legs, 1) AS leg,
        json_extract(unnest(legs), '$.steps[*]') AS steps
    FROM ${parts/routed_plans}
)
SELECT trip_id, (row_number() OVER (PARTITION BY trip_id ORDER BY leg, i) - 1)::INT AS segment_no,
    (leg - 1)::INT AS leg_no, step ->> '$.name' AS street,
    coalesce((step ->> '$.distance')::DOUBLE, 0) AS metres,
    coalesce((step ->> '$.duration')::DOUBLE, 0) AS duration,
    ((step ->> '$.maneuver.type') IN ('turn', 'roundabout', 'end_of_road')) IS TRUE AS is_stop,
    list_transform(
        coalesce((step -> '$.geometry.coordinates')::DOUBLE[][], []),
        lambda pair: {'lat': pair[2], 'lon': pair[1]}) AS points
FROM (SELECT trip_id, leg, generate_subscripts(steps, 1) AS i, unnest(steps) AS step FROM legs)
