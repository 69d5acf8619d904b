-- Engines that run lean or rich, by week and cylinder bank, for the workshop.
WITH trims AS (
    SELECT veh_id, floor(day_num / 7)::BIGINT AS week_no, unnest([1, 2]) AS bank,
        unnest([
            short_term_fuel_trim_b1_pct + long_term_fuel_trim_b1_pct,
            short_term_fuel_trim_b2_pct + long_term_fuel_trim_b2_pct
        ]) AS total
    FROM history WHERE veh_id IS NOT NULL AND day_num IS NOT NULL AND engine_rpm > 0
)
SELECT veh_id, week_no, bank, count(*) AS samples, avg(total) AS mean_trim_pct,
    count(*) FILTER (abs(total) > 10) / count(*) AS outside_share,
    CASE WHEN samples < 30 THEN 'too_few' WHEN mean_trim_pct > 10 THEN 'lean'
        WHEN mean_trim_pct < -10 THEN 'rich' ELSE 'ok' END AS status
FROM trims WHERE total IS NOT NULL GROUP BY veh_id, week_no, bank
