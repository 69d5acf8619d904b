-- Drives of different vehicles that were at the same place at the same time.
WITH sightings AS (
    SELECT veh_id, trip, timestamp_ms, latitude, longitude,
        day_num * 86400000 + timestamp_ms AS clock
    FROM located WHERE trip IS NOT NULL
), pairs AS (
    SELECT a.veh_id AS veh_a, a.trip AS trip_a, b.veh_id AS veh_b, b.trip AS trip_b, a.timestamp_ms,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS metres
    FROM sightings a JOIN sightings b ON b.clock BETWEEN a.clock - 5001 AND a.clock + 5001
    WHERE a.veh_id < b.veh_id AND abs(a.clock - b.clock) <= 5000
)
SELECT veh_a, trip_a, veh_b, trip_b, min(metres) AS min_distance_m,
    min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
FROM pairs WHERE metres <= 50 GROUP BY ALL
