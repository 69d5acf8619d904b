-- Every vehicle's line of air flow on engine work, to find faulty sensors.
SELECT veh_id, count(*) AS samples, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    regr_r2(y, x) AS r_squared
FROM (SELECT *, engine_rpm * absolute_load_pct / 100 AS x, maf_g_sec AS y FROM history)
WHERE veh_id IS NOT NULL AND x IS NOT NULL AND engine_rpm > 0 AND y >= 0
GROUP BY veh_id HAVING count(*) >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
