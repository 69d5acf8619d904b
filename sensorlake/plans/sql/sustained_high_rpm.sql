-- Drives that stay at high rpm beyond a gear change.
WITH points AS (
    SELECT veh_id, trip, timestamp_ms, bool_or(engine_rpm > 3500 AND speed_kmh > 0) AS high
    FROM drive_rows WHERE engine_rpm IS NOT NULL AND speed_kmh IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT p.*, p.high AND count(*) >= 3 AND 2 * count(*) FILTER (w.high) >= count(*) AS sustained
    FROM points p JOIN points w USING (veh_id, trip)
    WHERE w.timestamp_ms BETWEEN p.timestamp_ms - 10000 AND p.timestamp_ms
    GROUP BY veh_id, trip, p.timestamp_ms, p.high
)
SELECT veh_id, trip, count(*) AS points, count(*) FILTER (high) AS high_points,
    count(*) FILTER (sustained) AS sustained_points,
    min(timestamp_ms) FILTER (sustained) AS first_sustained_ms
FROM judged GROUP BY veh_id, trip HAVING bool_or(sustained)
