-- The vehicle summary of the ingested CSV files.
WITH stored AS (
    SELECT if(numbers[2] % 1 = 0, TRY_CAST(numbers[2] AS BIGINT), NULL) AS veh_id,
        if(numbers[3] % 1 = 0, TRY_CAST(numbers[3] AS BIGINT), NULL) AS trip,
        numbers[7] AS speed_kmh, numbers[8] AS maf_g_sec, numbers[9] AS engine_rpm
    FROM csv_numbers WHERE numbers[26] IS NOT NULL AND numbers[7] >= 0
)
SELECT veh_id,
    count(DISTINCT trip) AS total_trips,
    round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed,
    round(avg(engine_rpm)::DECIMAL(28, 10), 1)::DOUBLE AS avg_rpm,
    round(sum(maf_g_sec) FILTER (maf_g_sec >= 0) / 14.7 / 740, 4) AS estimated_fuel,
    count(*) FILTER (engine_rpm > 6000 AND speed_kmh = 0)
        + count(*) FILTER (speed_kmh > 0 AND coalesce(engine_rpm, 0) = 0)
        + count(*) FILTER (maf_g_sec IS NULL) AS anomalies
FROM stored WHERE veh_id IS NOT NULL
GROUP BY veh_id HAVING count(trip) > 0
