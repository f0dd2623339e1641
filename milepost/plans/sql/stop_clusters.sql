WITH RECURSIVE stops AS (
    SELECT dev_id, lat, lon, [floor(lat * 10000), floor(lon * 10000)]::BIGINT[] AS cell
    FROM ${parts/located_reports} WHERE speed = 0
), dense AS (
    SELECT cell FROM stops GROUP BY cell HAVING count(*) >= 3
), touching AS (
    SELECT cell AS a, [cell[1] + north, cell[2] + east] AS b
    FROM dense, range(-1, 2) n(north), range(-1, 2) e(east)
), clusters(cell, name) USING KEY (cell) AS (
    SELECT cell, cell FROM dense
    UNION ALL
    SELECT b, min(clusters.name)
    FROM clusters JOIN touching ON a = clusters.cell JOIN recurring.clusters known ON known.cell = b
    WHERE clusters.name < known.name
    GROUP BY b
)
SELECT name[1] AS cell_lat, name[2] AS cell_lon, count(DISTINCT cell) AS n_cells,
    count(*) AS n_reports, count(DISTINCT dev_id) AS n_devices,
    avg(lat) AS center_lat, avg(lon) AS center_lon
FROM stops JOIN clusters USING (cell)
GROUP BY name
