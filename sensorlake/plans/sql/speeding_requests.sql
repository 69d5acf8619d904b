-- The list for each speeding call, by its own threshold, vehicle, days and limit.
WITH calls AS (
    SELECT * REPLACE (
        if(isfinite(threshold), threshold, 80) AS threshold, coalesce(row_limit, 200) AS row_limit)
    FROM report_requests WHERE report = 'speeding'
)
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY count(*) DESC, h.veh_id NULLS FIRST, h.trip NULLS FIRST, day_num NULLS FIRST
    )::INTEGER AS rank_no,
    h.veh_id, h.trip, day_num, count(*) AS speeding_records,
    round(max(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS max_speed_kmh,
    round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed_kmh
FROM calls c JOIN history h ON speed_kmh > threshold
WHERE threshold >= 0 AND row_limit BETWEEN 1 AND 1000 AND (c.veh_id IS NULL OR c.veh_id = h.veh_id)
    AND (day_min IS NULL OR day_num >= day_min) AND (day_max IS NULL OR day_num <= day_max)
GROUP BY request_id, row_limit, h.veh_id, h.trip, day_num QUALIFY rank_no <= row_limit
