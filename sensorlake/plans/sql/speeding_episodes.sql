-- Continuous stretches of speeding, so that one offence counts once.
WITH marked AS (
    SELECT *, lag(speed_kmh) OVER drive > 80
        AND timestamp_ms - lag(timestamp_ms) OVER drive <= 10000 AS continues
    FROM speed_points WINDOW drive AS (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER drive::INTEGER AS episode_no
    FROM marked WHERE speed_kmh > 80
    WINDOW drive AS (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
)
SELECT veh_id, trip, episode_no, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms,
    count(*) AS points, max(speed_kmh) AS max_speed_kmh, avg(speed_kmh) AS avg_speed_kmh
FROM numbered GROUP BY veh_id, trip, episode_no
