WITH candidates AS (
    SELECT address, lookup_id, doc ->> '$[0].lat' AS lat, doc ->> '$[0].lon' AS lon,
        doc ->> '$[0].display_name' AS display_name
    FROM (SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM geocode_replies)
), checked AS (
    SELECT *, (
        regexp_full_match(lat, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND regexp_full_match(lon, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(lat AS DOUBLE)) AND isfinite(try_cast(lon AS DOUBLE))
    ) IS TRUE AS usable
    FROM candidates
)
SELECT address, best.lookup_id, best.lat::DOUBLE AS lat, best.lon::DOUBLE AS lon,
    best.display_name, n_replies, n_failed
FROM (
    SELECT address, arg_max(checked, lookup_id) FILTER (usable) AS best,
        count(*) AS n_replies, count(*) FILTER (NOT usable) AS n_failed
    FROM checked GROUP BY address
)
