WITH RECURSIVE one_way AS ${parts/road_links}, links AS (
    SELECT a, b FROM one_way UNION SELECT b, a FROM one_way
), areas(node, area) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(areas.area)
    FROM areas JOIN links ON a = areas.node JOIN recurring.areas known ON known.node = b
    WHERE areas.area < known.area
    GROUP BY b
)
SELECT node[1] AS lat_e6, node[2] AS lon_e6, area[1] AS area_lat_e6, area[2] AS area_lon_e6,
    count(*) OVER (PARTITION BY area) AS area_size,
    (SELECT count(*) FROM links WHERE a = node AND b <> a) AS degree
FROM areas
