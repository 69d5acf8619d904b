-- The store after the uploads are merged into the history.
WITH winners AS (
    SELECT * EXCLUDE (file_name, line_no, landed_at) FROM uploads
    WHERE veh_id IS NOT NULL AND trip IS NOT NULL AND timestamp_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY veh_id, trip, timestamp_ms
        ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT 'kept' AS action, * FROM history ANTI JOIN winners USING (veh_id, trip, timestamp_ms)
UNION ALL
SELECT 'replaced', * FROM winners SEMI JOIN history USING (veh_id, trip, timestamp_ms)
UNION ALL
SELECT 'inserted', * FROM winners ANTI JOIN history USING (veh_id, trip, timestamp_ms)
