-- How many drives lead from one area to another, and how long they take.
WITH drives AS (
    SELECT veh_id,
        floor(arg_min(latitude, timestamp_ms) * 100)::BIGINT AS from_y,
        floor(arg_min(longitude, timestamp_ms) * 100)::BIGINT AS from_x,
        floor(arg_max(latitude, timestamp_ms) * 100)::BIGINT AS to_y,
        floor(arg_max(longitude, timestamp_ms) * 100)::BIGINT AS to_x,
        (max(timestamp_ms) - min(timestamp_ms)) / 1000 AS duration_s
    FROM fixes GROUP BY veh_id, trip HAVING count(*) > 1
)
SELECT from_y, from_x, to_y, to_x, count(*) AS drives, count(DISTINCT veh_id) AS vehicles,
    median(duration_s) AS median_duration_s
FROM drives GROUP BY ALL
