-- The 200 vehicle trips with the most samples above 80 km/h.
SELECT row_number() OVER (
        ORDER BY count(*) DESC, veh_id NULLS FIRST, trip NULLS FIRST, day_num NULLS FIRST
    )::INTEGER AS rank_no,
    veh_id, trip, day_num, count(*) AS speeding_records,
    round(max(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS max_speed_kmh,
    round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed_kmh
FROM history WHERE speed_kmh > 80
GROUP BY veh_id, trip, day_num QUALIFY rank_no <= 200
