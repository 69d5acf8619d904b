-- Stretches with a frozen speed sensor, whose readings can't be trusted.
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
        - row_number() OVER (PARTITION BY veh_id, trip, speed_kmh ORDER BY timestamp_ms) AS run
    FROM speed_points
)
SELECT veh_id, trip, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms,
    count(*) AS points, speed_kmh
FROM runs WHERE speed_kmh > 0 GROUP BY veh_id, trip, speed_kmh, run HAVING count(*) >= 20
