-- The uploaded samples whose rpm is unusually high for their vehicle's history.
WITH ranked AS (
    SELECT veh_id, engine_rpm,
        100 * count(*) OVER (vehicle ORDER BY engine_rpm) >= 99 * count(*) OVER vehicle AS tail
    FROM history WHERE speed_kmh > 0 AND engine_rpm > 0 WINDOW vehicle AS (PARTITION BY veh_id)
), limits AS (
    SELECT veh_id, min(engine_rpm) FILTER (tail) AS own_rpm
    FROM ranked GROUP BY veh_id HAVING count(*) >= 50
)
SELECT file_name, line_no, veh_id, engine_rpm, coalesce(own_rpm, 3500) AS limit_rpm,
    if(own_rpm IS NULL, 'default', 'history') AS basis
FROM uploads LEFT JOIN limits USING (veh_id)
WHERE veh_id IS NOT NULL AND speed_kmh > 0 AND engine_rpm > limit_rpm
