-- The history's stored and dropped rows, by day and outcome.
SELECT floor(day_num)::BIGINT AS day_no,
    CASE WHEN energy_consumption IS NULL THEN 'no_energy' WHEN speed_kmh IS NULL THEN 'no_speed'
        WHEN speed_kmh < 0 THEN 'negative_speed' ELSE 'stored' END AS outcome,
    count(*) AS row_count, count(DISTINCT veh_id) AS vehicles, sum(speed_kmh) AS speed_sum
FROM history GROUP BY ALL
