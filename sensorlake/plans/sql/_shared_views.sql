-- Views that the statements in this folder share; they are put in front of each of them.
WITH RECURSIVE
history AS (
    SELECT veh_id, trip, intersection, bus_stops, focus_points,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (veh_id, trip, intersection, bus_stops, focus_points)))
            THEN COLUMNS(* EXCLUDE (veh_id, trip, intersection, bus_stops, focus_points)) END
    FROM sensor_samples
),
uploads AS (
    SELECT file_name, line_no, landed_at, veh_id, trip, intersection, bus_stops, focus_points,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (
            file_name, line_no, landed_at, veh_id, trip, intersection, bus_stops, focus_points)))
        THEN COLUMNS(* EXCLUDE (
            file_name, line_no, landed_at, veh_id, trip, intersection, bus_stops, focus_points))
        END
    FROM upload_samples
),
timed_uploads AS (
    SELECT *, day_num * 86400000 + timestamp_ms AS clock,
        TRY_CAST(round(clock) AS BIGINT) AS taken_ms,
        (epoch_us(landed_at) - 1704067200000000) / 1000 AS landed_ms,
        DATE '2024-01-01' + floor(landed_ms / 86400000)::INTEGER AS landed_on
    FROM uploads
),
located AS (
    SELECT * FROM history
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
),
drive_rows AS (
    SELECT * FROM history WHERE veh_id IS NOT NULL AND trip IS NOT NULL AND timestamp_ms IS NOT NULL
),
speed_points AS (
    SELECT veh_id, trip, timestamp_ms, max(speed_kmh) AS speed_kmh
    FROM drive_rows WHERE speed_kmh >= 0 GROUP BY ALL
),
fixes AS (
    SELECT veh_id, trip, timestamp_ms, latitude, longitude FROM located
    WHERE veh_id IS NOT NULL AND trip IS NOT NULL AND timestamp_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY veh_id, trip, timestamp_ms ORDER BY latitude, longitude) = 1
),
csv_lines AS (
    SELECT *, row_number() OVER in_file AS place,
        regexp_replace(line_text, '^\x{FEFF}', '') AS unmarked,
        first_value(unmarked) OVER in_file = unmarked AS equals_header,
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(unmarked || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM landing_lines WHERE trim(line_text, ' ') <> ''
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
),
csv_numbers AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END
            FOR field IN fields
        ] AS numbers
    FROM csv_lines WHERE place > 1
),
raw_headers AS (
    SELECT [
        'DayNum', 'VehId', 'Trip', 'Timestamp(ms)', 'Latitude[deg]', 'Longitude[deg]',
        'Vehicle Speed[km/h]', 'MAF[g/sec]', 'Engine RPM[RPM]', 'Absolute Load[%]', 'OAT[DegC]',
        'Fuel Rate[L/hr]', 'Air Conditioning Power[kW]', 'Air Conditioning Power[Watts]',
        'Heater Power[Watts]', 'HV Battery Current[A]', 'HV Battery SOC[%]',
        'HV Battery Voltage[V]', 'Short Term Fuel Trim Bank 1[%]',
        'Short Term Fuel Trim Bank 2[%]', 'Long Term Fuel Trim Bank 1[%]',
        'Long Term Fuel Trim Bank 2[%]', 'Elevation Raw[m]', 'Elevation Smoothed[m]', 'Gradient',
        'Energy_Consumption', 'Matchted Latitude[deg]', 'Matched Longitude[deg]', 'Match Type',
        'Class of Speed Limit', 'Speed Limit[km/h]', 'Speed Limit with Direction[km/h]',
        'Intersection', 'Bus Stops', 'Focus Points'
    ] AS headers
)
