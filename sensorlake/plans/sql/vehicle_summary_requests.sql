-- The summary that each vehicle-summary call is answered with.
WITH answers AS (
    SELECT veh_id,
        count(DISTINCT trip) AS total_trips,
        round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed,
        round(avg(engine_rpm)::DECIMAL(28, 10), 1)::DOUBLE AS avg_rpm,
        round(sum(maf_g_sec) FILTER (maf_g_sec >= 0) / 14.7 / 740, 4) AS estimated_fuel,
        count(*) FILTER (engine_rpm > 6000 AND speed_kmh = 0)
            + count(*) FILTER (speed_kmh > 0 AND coalesce(engine_rpm, 0) = 0)
            + count(*) FILTER (maf_g_sec IS NULL) AS anomalies
    FROM history WHERE veh_id IS NOT NULL
    GROUP BY veh_id HAVING count(trip) > 0
)
SELECT request_id, answers.*
FROM report_requests JOIN answers USING (veh_id)
WHERE report = 'vehicle_summary'
