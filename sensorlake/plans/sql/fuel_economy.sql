-- Litres per 100 km of every drive, to compare drives of different lengths.
WITH air AS (
    SELECT veh_id, trip, timestamp_ms, max(maf_g_sec) AS air
    FROM drive_rows WHERE maf_g_sec >= 0 GROUP BY ALL
), pairs AS (
    SELECT veh_id, trip, timestamp_ms - lag(timestamp_ms) OVER track AS gap,
        lag(air) OVER track AS air_before,
        2 * 6371 * asin(sqrt(abs(
            sin(radians(latitude - lag(latitude) OVER track) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
                * sin(radians(longitude - lag(longitude) OVER track) / 2) ^ 2))) AS km
    FROM fixes LEFT JOIN air USING (veh_id, trip, timestamp_ms)
    WINDOW track AS (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
)
SELECT veh_id, trip, count(*) AS steps, sum(km) AS distance_km,
    sum(air_before * gap / 1000) / 14.7 / 740 AS fuel_l,
    if(distance_km >= 0.1, 100 * fuel_l / distance_km, NULL) AS l_per_100km
FROM pairs WHERE gap <= 10000 AND km / (gap / 3600000) <= 250 AND air_before IS NOT NULL
GROUP BY veh_id, trip
