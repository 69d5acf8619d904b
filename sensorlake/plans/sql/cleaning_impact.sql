-- Every vehicle's figures before and after cleaning, to reconcile the two sources.
SELECT veh_id, count(*) AS raw_rows, count(*) FILTER (clean) AS clean_rows,
    count(DISTINCT trip) AS raw_trips, count(DISTINCT trip) FILTER (clean) AS clean_trips,
    avg(speed_kmh) AS raw_avg_speed, avg(speed_kmh) FILTER (clean) AS clean_avg_speed,
    sum(maf_g_sec) FILTER (maf_g_sec >= 0) / 14.7 / 740 AS raw_fuel_l,
    sum(maf_g_sec) FILTER (maf_g_sec >= 0 AND clean) / 14.7 / 740 AS clean_fuel_l
FROM (SELECT *, energy_consumption IS NOT NULL AND speed_kmh >= 0 AS clean FROM history)
WHERE veh_id IS NOT NULL GROUP BY veh_id
