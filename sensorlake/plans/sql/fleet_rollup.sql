-- The dashboard by vehicle and week, with subtotals for drilling down.
SELECT ['vehicle_week', 'vehicle', 'week', 'fleet'][grouping(veh_id, week_no) + 1] AS grain,
    veh_id, week_no, count(*) AS samples,
    count(DISTINCT veh_id) AS vehicles, count(DISTINCT trip) AS trips,
    count(*) FILTER (speed_kmh > 80) AS speeding_samples, avg(speed_kmh) AS avg_speed,
    sum(maf_g_sec) FILTER (maf_g_sec >= 0) / 14.7 / 740 AS fuel_l
FROM (SELECT *, floor(day_num / 7)::BIGINT AS week_no FROM history)
GROUP BY CUBE (veh_id, week_no) HAVING count(*) > 0
