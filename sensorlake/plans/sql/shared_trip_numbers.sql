-- Trip numbers under which the trip reports mix several vehicles.
WITH segments AS (
    SELECT *,
        2 * 6371 * asin(sqrt(abs(
            sin(radians(latitude - lag(latitude) OVER track) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
                * sin(radians(longitude - lag(longitude) OVER track) / 2) ^ 2))) AS km
    FROM history WHERE trip IS NOT NULL AND veh_id IS NOT NULL
    WINDOW track AS (
        PARTITION BY trip, veh_id
        ORDER BY timestamp_ms NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST)
)
SELECT trip, veh_id, count(*) OVER (PARTITION BY trip) AS vehicles, count(*) AS samples,
    min(day_num) AS start_day, round(sum(km), 3) AS distance_km
FROM segments GROUP BY trip, veh_id QUALIFY vehicles > 1
