-- Every vehicle's last known position, day by day.
WITH carried AS (
    SELECT *, floor(day_num)::BIGINT AS seen_on, unnest(range(7))::INTEGER AS age_days
    FROM located WHERE veh_id IS NOT NULL AND day_num IS NOT NULL AND timestamp_ms IS NOT NULL
)
SELECT veh_id, seen_on + age_days AS day_no, latitude, longitude, age_days
FROM carried WHERE day_no <= (SELECT max(seen_on) FROM carried)
QUALIFY row_number() OVER (
    PARTITION BY veh_id, day_no
    ORDER BY day_num DESC, timestamp_ms DESC, latitude DESC, longitude DESC) = 1
