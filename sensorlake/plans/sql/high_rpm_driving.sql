-- The 200 vehicle trips with the most samples above 3500 rpm while moving.
SELECT row_number() OVER (
        ORDER BY count(*) DESC, veh_id NULLS FIRST, trip NULLS FIRST)::INTEGER AS rank_no,
    veh_id, trip, count(*) AS high_rpm_samples,
    round(max(engine_rpm)::DECIMAL(28, 10), 1)::DOUBLE AS max_rpm,
    round(avg(engine_rpm)::DECIMAL(28, 10), 1)::DOUBLE AS avg_rpm,
    round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed_kmh
FROM history WHERE engine_rpm > 3500 AND speed_kmh > 0
GROUP BY veh_id, trip QUALIFY rank_no <= 200
