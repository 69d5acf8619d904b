-- The trip summaries of history and uploads together, computed from scratch.
WITH both_tables AS (
    SELECT *, false AS uploaded FROM history
    UNION ALL BY NAME
    SELECT *, true AS uploaded FROM uploads
), segments AS (
    SELECT *,
        2 * 6371 * asin(sqrt(abs(
            sin(radians(latitude - lag(latitude) OVER track) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
                * sin(radians(longitude - lag(longitude) OVER track) / 2) ^ 2))) AS km
    FROM both_tables WHERE trip IS NOT NULL
    WINDOW track AS (
        PARTITION BY trip
        ORDER BY timestamp_ms NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST)
)
SELECT trip,
    CASE WHEN bool_and(uploaded) THEN 'new' WHEN bool_or(uploaded) THEN 'updated'
        ELSE 'untouched' END AS status,
    count(*) AS samples, min(veh_id) AS veh_id,
    min(timestamp_ms) AS start_time, max(timestamp_ms) AS end_time,
    round(sum(km), 3) AS distance_km, round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed
FROM segments GROUP BY trip
