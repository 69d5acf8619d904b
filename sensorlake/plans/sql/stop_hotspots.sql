-- Connected areas in which vehicles often stand, such as depots and congested roads.
WITH RECURSIVE busy AS (
    SELECT floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x,
        count(DISTINCT (veh_id, trip)) AS drives
    FROM located WHERE veh_id IS NOT NULL AND trip IS NOT NULL AND speed_kmh = 0
    GROUP BY ALL HAVING drives >= 2
), linked AS (
    SELECT *, cell_y AS y, cell_x AS x FROM busy
    UNION
    SELECT l.cell_y, l.cell_x, l.drives, b.cell_y, b.cell_x
    FROM linked l JOIN busy b ON b.cell_y BETWEEN l.y - 1 AND l.y + 1 AND abs(b.cell_x - l.x) <= 1
)
SELECT cell_y, cell_x, drives, min([y, x])[1] AS hotspot_y, min([y, x])[2] AS hotspot_x,
    count(*) AS hotspot_cells
FROM linked GROUP BY cell_y, cell_x, drives
