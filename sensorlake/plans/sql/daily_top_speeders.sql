-- The three worst speeders of each day, and their share of its speeding.
SELECT floor(day_num)::BIGINT AS day_no,
    row_number() OVER (PARTITION BY day_no ORDER BY count(*) DESC, veh_id)::INTEGER AS rank_no,
    veh_id, count(*) AS events, max(speed_kmh) AS max_speed_kmh,
    count(*) / sum(count(*)) OVER (PARTITION BY day_no) AS day_share
FROM history WHERE veh_id IS NOT NULL AND day_num IS NOT NULL AND speed_kmh > 80
GROUP BY day_no, veh_id QUALIFY rank_no <= 3
