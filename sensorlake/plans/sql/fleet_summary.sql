-- The dashboard in one row: vehicles, trips, mean speed, fuel and the top speeder.
WITH top AS (
    SELECT veh_id, count(*) AS events FROM history WHERE speed_kmh > 80 AND veh_id IS NOT NULL
    GROUP BY veh_id ORDER BY events DESC, veh_id LIMIT 1
)
SELECT count(DISTINCT veh_id) AS total_vehicles, count(DISTINCT trip) AS total_trips,
    round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed,
    round(sum(maf_g_sec) FILTER (maf_g_sec >= 0) / 14.7 / 740, 4) AS total_fuel_estimated,
    (SELECT veh_id FROM top) AS top_speeding_veh_id,
    (SELECT events FROM top) AS top_speeding_events
FROM history
