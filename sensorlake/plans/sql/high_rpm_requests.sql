-- The list for each high-rpm call, by its own threshold, vehicle and limit.
WITH calls AS (
    SELECT * REPLACE (
        if(isfinite(threshold), threshold, 3500) AS threshold,
        coalesce(row_limit, 200) AS row_limit)
    FROM report_requests WHERE report = 'high_rpm'
)
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY count(*) DESC, h.veh_id NULLS FIRST, h.trip NULLS FIRST
    )::INTEGER AS rank_no,
    h.veh_id, h.trip, count(*) AS high_rpm_samples,
    round(max(engine_rpm)::DECIMAL(28, 10), 1)::DOUBLE AS max_rpm,
    round(avg(engine_rpm)::DECIMAL(28, 10), 1)::DOUBLE AS avg_rpm,
    round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed_kmh
FROM calls c JOIN history h ON engine_rpm > threshold
WHERE threshold >= 0 AND row_limit BETWEEN 1 AND 1000 AND speed_kmh > 0
    AND (c.veh_id IS NULL OR c.veh_id = h.veh_id)
GROUP BY request_id, row_limit, h.veh_id, h.trip QUALIFY rank_no <= row_limit
