-- The beginning of every trip as parallel series for charts.
WITH numbered AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY trip
            ORDER BY timestamp_ms NULLS FIRST, speed_kmh NULLS FIRST,
                engine_rpm NULLS FIRST, maf_g_sec NULLS FIRST
        )::INTEGER AS seq_no
    FROM history WHERE trip IS NOT NULL
)
SELECT trip, count(*) AS "count",
    list(timestamp_ms ORDER BY seq_no) AS timestamps, list(speed_kmh ORDER BY seq_no) AS speed_kmh,
    list(engine_rpm ORDER BY seq_no) AS rpm, list(maf_g_sec ORDER BY seq_no) AS maf_g_per_s
FROM numbered WHERE seq_no <= 500 GROUP BY trip
