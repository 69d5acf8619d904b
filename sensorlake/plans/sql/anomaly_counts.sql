-- Which physical rules each drive breaks, to trace anomalies back to a sensor.
SELECT veh_id, trip, count(*) AS samples,
    count(*) FILTER (engine_rpm > 6000 AND speed_kmh = 0) AS a_high_rpm_stopped,
    count(*) FILTER (speed_kmh > 0 AND engine_rpm IS NULL) AS a_speed_without_rpm,
    count(*) FILTER (speed_kmh > 0 AND engine_rpm = 0) AS a_speed_with_zero_rpm,
    count(*) FILTER (maf_g_sec IS NULL) AS a_missing_maf,
    a_high_rpm_stopped + a_speed_without_rpm + a_speed_with_zero_rpm + a_missing_maf AS anomalies,
    count(*) FILTER (
        engine_rpm > 6000 AND speed_kmh = 0 OR speed_kmh > 0 AND coalesce(engine_rpm, 0) = 0
        OR maf_g_sec IS NULL) AS anomalous_rows
FROM history GROUP BY veh_id, trip
