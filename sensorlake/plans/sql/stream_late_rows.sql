-- The rows that arrived after newer data of their vehicle.
SELECT file_name, line_no, veh_id, trip,
    max(taken_ms) OVER (
        PARTITION BY veh_id ORDER BY landed_on
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) - taken_ms AS behind_ms
FROM timed_uploads WHERE veh_id IS NOT NULL QUALIFY behind_ms > 0
