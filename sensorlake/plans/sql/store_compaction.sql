-- Each day of the store before and after exact copies are dropped.
WITH compacted AS (
    SELECT * EXCLUDE (file_name, line_no, landed_at), count(*) AS copies
    FROM uploads WHERE energy_consumption IS NOT NULL AND speed_kmh >= 0 GROUP BY ALL
)
SELECT floor(day_num)::BIGINT AS day_no, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    count(DISTINCT veh_id) AS vehicles, sum(speed_kmh) AS speed_sum
FROM compacted GROUP BY ALL
