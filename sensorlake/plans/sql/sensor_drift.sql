-- How far the uploads' readings have moved from the history that models learnt from.
WITH readings AS (
    FROM (SELECT *, 0 AS new FROM history UNION ALL BY NAME SELECT *, 1 AS new FROM uploads)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        speed_kmh, engine_rpm, maf_g_sec,
        absolute_load_pct, outside_air_temp_c, energy_consumption))
), shares AS (
    SELECT column_name, new, value,
        count(value) FILTER (new = 0) OVER so_far
            / nullif(count(value) FILTER (new = 0) OVER whole, 0)
        - count(value) FILTER (new = 1) OVER so_far
            / nullif(count(value) FILTER (new = 1) OVER whole, 0) AS gap
    FROM readings
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name,
    count(value) FILTER (new = 0) AS history_values, count(value) FILTER (new = 1) AS upload_values,
    avg(value) FILTER (new = 0) AS history_mean, avg(value) FILTER (new = 1) AS upload_mean,
    max(abs(gap)) AS ks_distance
FROM shares GROUP BY column_name
