-- The distance to every sample, from the one before and from the start of its trip.
WITH segments AS (
    SELECT trip, row_number() OVER track AS seq_no, timestamp_ms, latitude, longitude,
        lag(latitude) OVER track AS prev_lat, lag(longitude) OVER track AS prev_lon,
        2 * 6371 * asin(sqrt(abs(
            sin(radians(latitude - lag(latitude) OVER track) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
                * sin(radians(longitude - lag(longitude) OVER track) / 2) ^ 2))) AS segment_km
    FROM history WHERE trip IS NOT NULL
    WINDOW track AS (
        PARTITION BY trip
        ORDER BY timestamp_ms NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST)
)
SELECT *, coalesce(sum(segment_km) OVER (PARTITION BY trip ORDER BY seq_no), 0) AS total_km
FROM segments
