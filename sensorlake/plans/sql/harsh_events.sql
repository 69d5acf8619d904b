-- Harsh braking and acceleration, found from consecutive speed readings.
WITH points AS (
    SELECT veh_id, trip, timestamp_ms, max(speed_kmh) AS to_kmh
    FROM drive_rows WHERE speed_kmh BETWEEN 0 AND 250 GROUP BY ALL
), pairs AS (
    SELECT *, lag(to_kmh) OVER drive AS from_kmh, timestamp_ms - lag(timestamp_ms) OVER drive AS gap
    FROM points WINDOW drive AS (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
)
SELECT veh_id, trip, timestamp_ms, if(to_kmh > from_kmh, 'acceleration', 'braking') AS kind,
    from_kmh, to_kmh, 1000 * (to_kmh - from_kmh) / gap AS rate_kmh_s
FROM pairs WHERE gap <= 5000 AND abs(rate_kmh_s) >= 12
