-- The trip summary per vehicle, which stays right where vehicles share a trip number.
WITH segments AS (
    SELECT *,
        2 * 6371 * asin(sqrt(abs(
            sin(radians(latitude - lag(latitude) OVER track) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
                * sin(radians(longitude - lag(longitude) OVER track) / 2) ^ 2))) AS km
    FROM history WHERE veh_id IS NOT NULL AND trip IS NOT NULL
    WINDOW track AS (
        PARTITION BY veh_id, trip
        ORDER BY timestamp_ms NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST)
)
SELECT veh_id, trip,
    min(timestamp_ms) AS start_time, max(timestamp_ms) AS end_time,
    round(sum(km), 3) AS distance_km,
    round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed
FROM segments GROUP BY veh_id, trip
