-- Every vehicle's driving sessions, cut by pauses instead of trip numbers.
WITH marked AS (
    SELECT *,
        taken_ms - lag(taken_ms) OVER (PARTITION BY veh_id ORDER BY taken_ms) > 300000 AS opens
    FROM timed_uploads WHERE veh_id IS NOT NULL AND landed_ms - taken_ms BETWEEN 0 AND 72 * 3600000
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY veh_id ORDER BY taken_ms) AS session_no
    FROM marked
)
SELECT veh_id, epoch_ms(1704067200000 + min(taken_ms)) AS session_start,
    epoch_ms(1704067200000 + max(taken_ms)) AS session_end,
    count(*) AS samples, max(speed_kmh) AS max_speed_kmh
FROM numbered GROUP BY veh_id, session_no
