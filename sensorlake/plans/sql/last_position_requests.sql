-- The position that each last-position call is answered with.
WITH answers AS (
    SELECT veh_id, latitude AS lat, longitude AS lon, speed_kmh AS speed,
        timestamp_ms AS "timestamp"
    FROM history
    WHERE veh_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY veh_id
        ORDER BY timestamp_ms DESC NULLS LAST, latitude DESC, longitude DESC,
            speed_kmh DESC NULLS LAST
    ) = 1
)
SELECT request_id, answers.*
FROM report_requests JOIN answers USING (veh_id)
WHERE report = 'last_position'
