-- The vehicle summary of the clean uploads, updated batch by batch.
SELECT veh_id, count(*) AS samples,
    count(DISTINCT trip) AS total_trips,
    round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed,
    round(avg(engine_rpm)::DECIMAL(28, 10), 1)::DOUBLE AS avg_rpm,
    round(sum(maf_g_sec) FILTER (maf_g_sec >= 0) / 14.7 / 740, 4) AS estimated_fuel,
    count(*) FILTER (engine_rpm > 6000 AND speed_kmh = 0)
        + count(*) FILTER (speed_kmh > 0 AND coalesce(engine_rpm, 0) = 0)
        + count(*) FILTER (maf_g_sec IS NULL) AS anomalies
FROM uploads WHERE veh_id IS NOT NULL AND energy_consumption IS NOT NULL AND speed_kmh >= 0
GROUP BY veh_id HAVING count(trip) > 0
