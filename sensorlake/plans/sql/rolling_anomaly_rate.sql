-- Every vehicle's daily anomaly rate against its previous week, to catch failing sensors.
WITH days AS (
    SELECT veh_id, floor(day_num)::BIGINT AS day_no, count(*) AS samples,
        count(*) FILTER (
            engine_rpm > 6000 AND speed_kmh = 0 OR speed_kmh > 0 AND coalesce(engine_rpm, 0) = 0
            OR maf_g_sec IS NULL) AS anomalous
    FROM history WHERE veh_id IS NOT NULL AND day_num IS NOT NULL GROUP BY ALL
)
SELECT d.*, d.anomalous / d.samples AS rate, coalesce(sum(p.samples), 0)::BIGINT AS prior_samples,
    sum(p.anomalous) / sum(p.samples) AS prior_rate,
    coalesce(d.anomalous >= 5 AND rate > 2 * prior_rate, false) AS alert
FROM days d
LEFT JOIN days p ON p.veh_id = d.veh_id AND p.day_no BETWEEN d.day_no - 7 AND d.day_no - 1
GROUP BY d.veh_id, d.day_no, d.samples, d.anomalous
