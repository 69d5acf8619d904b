-- The summary that each trip-summary call is answered with.
WITH answers AS (
    WITH segments AS (
        SELECT *,
            2 * 6371 * asin(sqrt(abs(
                sin(radians(latitude - lag(latitude) OVER track) / 2) ^ 2
                + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
                    * sin(radians(longitude - lag(longitude) OVER track) / 2) ^ 2))) AS km
        FROM history WHERE trip IS NOT NULL
        WINDOW track AS (
            PARTITION BY trip
            ORDER BY timestamp_ms NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST)
    )
    SELECT trip, min(veh_id) AS veh_id,
        min(timestamp_ms) AS start_time, max(timestamp_ms) AS end_time,
        round(sum(km), 3) AS distance_km,
        round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed
    FROM segments GROUP BY trip
)
SELECT request_id, answers.*
FROM report_requests JOIN answers USING (trip)
WHERE report = 'trip_summary'
