-- Every drive's distance, corrected as late fixes arrive.
WITH uploaded_fixes AS (
    SELECT * FROM uploads
    WHERE veh_id IS NOT NULL AND trip IS NOT NULL AND timestamp_ms IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number() OVER (
        PARTITION BY veh_id, trip, timestamp_ms ORDER BY latitude, longitude) = 1
), segments AS (
    SELECT *,
        2 * 6371 * asin(sqrt(abs(
            sin(radians(latitude - lag(latitude) OVER track) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
                * sin(radians(longitude - lag(longitude) OVER track) / 2) ^ 2))) AS km
    FROM uploaded_fixes WINDOW track AS (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
)
SELECT veh_id, trip, count(*) AS fixes, min(timestamp_ms) AS start_time,
    max(timestamp_ms) AS end_time, coalesce(sum(km), 0) AS distance_km
FROM segments GROUP BY veh_id, trip
