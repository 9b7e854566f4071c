WITH RECURSIVE located AS (
    SELECT floor(8 * lat)::INTEGER AS cell_y, floor(8 * if(lon = 180, -180, lon))::INTEGER AS cell_x
    FROM silver_history
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
),
busy AS (
    SELECT row_number() OVER (ORDER BY cell_y, cell_x) AS id, cell_y, cell_x, count(*) AS cell_rows
    FROM located
    GROUP BY cell_y, cell_x
    HAVING cell_rows >= 3 AND cell_rows * 10000 >= (SELECT count(*) FROM located)
),
touching AS (
    SELECT one.id, other.id AS neighbour
    FROM busy AS one JOIN busy AS other ON other.cell_y BETWEEN one.cell_y - 1 AND one.cell_y + 1
    WHERE abs(one.cell_x - other.cell_x) IN (0, 1, 2879)
),
reached(id, origin) AS (
    SELECT id, id FROM busy
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (id) WHERE origin < neighbour
),
hotspots AS (SELECT id, min(origin) AS hotspot FROM reached GROUP BY id)
SELECT cell_y, cell_x, cell_rows,
    arg_min(cell_y, id) OVER whole AS hotspot_y, arg_min(cell_x, id) OVER whole AS hotspot_x,
    count(*) OVER whole AS hotspot_cells, (sum(cell_rows) OVER whole)::BIGINT AS hotspot_rows
FROM busy JOIN hotspots USING (id)
WINDOW whole AS (PARTITION BY hotspot)
