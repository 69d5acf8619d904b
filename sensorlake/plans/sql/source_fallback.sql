-- What the reports read with a filled, empty or missing store.
WITH figures AS (
    SELECT 'raw' AS source, count(*) AS row_count,
        count(DISTINCT veh_id) AS total_vehicles, count(DISTINCT trip) AS total_trips,
        round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE AS avg_speed
    FROM history
    UNION ALL
    SELECT 'store', count(*), count(DISTINCT veh_id), count(DISTINCT trip),
        round(avg(speed_kmh)::DECIMAL(28, 10), 2)::DOUBLE
    FROM uploads WHERE energy_consumption IS NOT NULL AND speed_kmh >= 0 HAVING count(*) > 0
), situations (situation, source) AS (
    VALUES ('store_filled', (SELECT max(source) FROM figures)),
        ('store_empty', 'raw'), ('store_missing', 'raw'), ('nothing', 'none')
)
SELECT * FROM situations LEFT JOIN figures USING (source)
