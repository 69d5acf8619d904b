-- Every vehicle's newest position, however late older ones arrive.
SELECT veh_id, day_num, timestamp_ms, latitude, longitude, speed_kmh
FROM uploads
WHERE veh_id IS NOT NULL AND day_num IS NOT NULL AND timestamp_ms IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
QUALIFY row_number() OVER (
    PARTITION BY veh_id
    ORDER BY day_num DESC, timestamp_ms DESC, latitude DESC, longitude DESC,
        speed_kmh DESC NULLS LAST
) = 1
