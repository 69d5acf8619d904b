-- The vehicle with the most speeding samples.
SELECT 1 AS rank_no, veh_id, count(*) AS events
FROM history WHERE speed_kmh > 80 AND veh_id IS NOT NULL
GROUP BY veh_id ORDER BY events DESC, veh_id LIMIT 1
