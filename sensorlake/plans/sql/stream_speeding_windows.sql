-- The sliding ten-minute windows in which a vehicle was speeding.
WITH windowed AS (
    SELECT *, (floor(taken_ms / 300000)::BIGINT - unnest([0, 1])) * 300000 AS start_ms
    FROM timed_uploads
    WHERE veh_id IS NOT NULL AND speed_kmh >= 0 AND landed_ms - taken_ms BETWEEN 0 AND 72 * 3600000
)
SELECT veh_id, epoch_ms(1704067200000 + start_ms) AS window_start, count(*) AS samples,
    count(*) FILTER (speed_kmh > 80) AS speeding_records, max(speed_kmh) AS max_speed_kmh
FROM windowed GROUP BY veh_id, start_ms HAVING max(speed_kmh) > 80
