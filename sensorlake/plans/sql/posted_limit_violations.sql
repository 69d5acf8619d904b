-- Speeding judged by each road's own limit instead of one threshold for all.
WITH judged AS (
    SELECT *,
        CASE WHEN speed_limit_dir_kmh > 0 THEN speed_limit_dir_kmh
            WHEN speed_limit_kmh > 0 THEN speed_limit_kmh END AS limit_kmh,
        if(speed_kmh > limit_kmh, speed_kmh - limit_kmh, NULL) AS excess
    FROM history WHERE veh_id IS NOT NULL AND speed_kmh >= 0
)
SELECT veh_id, limit_kmh, count(*) AS samples, count(excess) AS violations,
    count(excess) / count(*) AS violation_share,
    count(DISTINCT trip) FILTER (excess IS NOT NULL) AS violating_trips,
    max(excess) AS max_excess_kmh, avg(excess) AS avg_excess_kmh
FROM judged WHERE limit_kmh IS NOT NULL GROUP BY veh_id, limit_kmh
