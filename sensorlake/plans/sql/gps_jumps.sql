-- Impossible leaps between GPS fixes, which make trips seem longer than they were.
WITH pairs AS (
    SELECT veh_id, trip, timestamp_ms, lag(timestamp_ms) OVER track AS prev_timestamp_ms,
        2 * 6371 * asin(sqrt(abs(
            sin(radians(latitude - lag(latitude) OVER track) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
                * sin(radians(longitude - lag(longitude) OVER track) / 2) ^ 2))) AS jump_km
    FROM fixes WINDOW track AS (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
)
SELECT *, jump_km / ((timestamp_ms - prev_timestamp_ms) / 3600000) AS implied_kmh
FROM pairs WHERE implied_kmh > 250
