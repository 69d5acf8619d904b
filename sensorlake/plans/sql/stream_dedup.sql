-- The upload lines that get into a store which takes each sample only once.
SELECT file_name, line_no, veh_id, trip, timestamp_ms, speed_kmh, energy_consumption
FROM uploads WHERE energy_consumption IS NOT NULL AND speed_kmh >= 0
QUALIFY veh_id IS NULL OR trip IS NULL OR timestamp_ms IS NULL OR row_number() OVER (
    PARTITION BY veh_id, trip, timestamp_ms ORDER BY landed_at, file_name, line_no) = 1
