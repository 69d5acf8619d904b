-- Mean and 85th-percentile speed per map cell, to hold against the limits there.
WITH celled AS (
    SELECT floor(latitude * 1000)::BIGINT AS cell_y, floor(longitude * 1000)::BIGINT AS cell_x,
        veh_id, speed_kmh
    FROM located WHERE speed_kmh >= 0
), ranked AS (
    SELECT *, 100 * count(*) OVER (cell ORDER BY speed_kmh) >= 85 * count(*) OVER cell AS tail
    FROM celled WINDOW cell AS (PARTITION BY cell_y, cell_x)
)
SELECT cell_y, cell_x, count(*) AS samples, count(DISTINCT veh_id) AS vehicles,
    avg(speed_kmh) AS avg_speed_kmh, min(speed_kmh) FILTER (tail) AS p85_speed_kmh,
    count(*) FILTER (speed_kmh = 0) / count(*) AS stopped_share,
    count(*) FILTER (speed_kmh > 80) / count(*) AS speeding_share
FROM ranked GROUP BY cell_y, cell_x
