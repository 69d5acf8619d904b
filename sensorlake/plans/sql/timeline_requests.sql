-- The samples that each timeline call is answered with, up to its own limit.
WITH numbered AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY trip
            ORDER BY timestamp_ms NULLS FIRST, speed_kmh NULLS FIRST,
                engine_rpm NULLS FIRST, maf_g_sec NULLS FIRST
        )::INTEGER AS seq_no
    FROM history
)
SELECT request_id, seq_no, trip,
    timestamp_ms, speed_kmh, engine_rpm AS rpm, maf_g_sec AS maf_g_per_s
FROM report_requests JOIN numbered USING (trip)
WHERE report = 'trip_timeline' AND coalesce(row_limit, 500) BETWEEN seq_no AND 5000
