-- Long stretches of standing with the engine on, and the fuel that they waste.
WITH points AS (
    SELECT veh_id, trip, timestamp_ms, max(speed_kmh) = 0 AND max(engine_rpm) > 0 AS idles,
        max(maf_g_sec) FILTER (maf_g_sec >= 0) AS air
    FROM drive_rows WHERE engine_rpm IS NOT NULL AND speed_kmh >= 0 GROUP BY ALL
), marked AS (
    SELECT *, lag(idles) OVER drive
        AND timestamp_ms - lag(timestamp_ms) OVER drive <= 10000 AS continues
    FROM points WINDOW drive AS (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER drive AS episode
    FROM marked WHERE idles WINDOW drive AS (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
)
SELECT veh_id, trip, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms, count(*) AS points,
    avg(air) * (end_ms - start_ms) / 1000 / 14.7 / 740 AS fuel_l
FROM numbered GROUP BY veh_id, trip, episode HAVING end_ms - start_ms >= 30000
