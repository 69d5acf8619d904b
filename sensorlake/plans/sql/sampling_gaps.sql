-- Every drive's real sampling interval and dropouts, since fuel assumes one second.
WITH gaps AS (
    SELECT veh_id, trip, timestamp_ms - lag(timestamp_ms) OVER drive AS gap
    FROM (SELECT DISTINCT veh_id, trip, timestamp_ms FROM drive_rows)
    WINDOW drive AS (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
)
SELECT veh_id, trip, count(*) AS intervals, median(gap) AS median_interval_ms,
    max(gap) AS longest_interval_ms, count(*) FILTER (gap > 10000) AS dropouts,
    sum(if(gap > 10000, gap, 0)) AS dropout_ms
FROM gaps WHERE gap IS NOT NULL GROUP BY veh_id, trip
