-- Every drive's speed on a one-second grid, for tools that need even steps.
WITH pairs AS (
    SELECT *, lead(timestamp_ms) OVER drive AS next_ms, lead(speed_kmh) OVER drive AS next_kmh
    FROM speed_points WINDOW drive AS (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
), between_points AS (
    SELECT *,
        unnest(range(floor(timestamp_ms / 1000)::BIGINT + 1, ceil(next_ms / 1000)::BIGINT)) AS tick
    FROM pairs WHERE next_ms - timestamp_ms <= 10000
)
SELECT veh_id, trip, (timestamp_ms / 1000)::BIGINT AS second_no, speed_kmh, false AS interpolated
FROM speed_points WHERE timestamp_ms % 1000 = 0
UNION ALL
SELECT veh_id, trip, tick,
    speed_kmh + (next_kmh - speed_kmh) * (tick * 1000 - timestamp_ms) / (next_ms - timestamp_ms),
    true
FROM between_points
