-- The beginning of every trip, one numbered row per sample.
SELECT trip,
    row_number() OVER (
        PARTITION BY trip
        ORDER BY timestamp_ms NULLS FIRST, speed_kmh NULLS FIRST,
            engine_rpm NULLS FIRST, maf_g_sec NULLS FIRST
    )::INTEGER AS seq_no,
    timestamp_ms, speed_kmh, engine_rpm AS rpm, maf_g_sec AS maf_g_per_s
FROM history WHERE trip IS NOT NULL QUALIFY seq_no <= 500
