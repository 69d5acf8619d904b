-- Battery energy drawn and recovered on every drive.
WITH points AS (
    SELECT veh_id, trip, lead(timestamp_ms) OVER drive - timestamp_ms AS gap,
        min(hv_battery_current_a * hv_battery_voltage_v)
            * if(gap <= 10000, gap / 1000, 0) / 3600000 AS kwh
    FROM drive_rows WHERE hv_battery_current_a IS NOT NULL AND hv_battery_voltage_v IS NOT NULL
    GROUP BY veh_id, trip, timestamp_ms
    WINDOW drive AS (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
)
SELECT veh_id, trip, count(*) AS points, sum(if(kwh < 0, -kwh, 0)) AS drawn_kwh,
    sum(if(kwh > 0, kwh, 0)) AS recovered_kwh,
    recovered_kwh / nullif(drawn_kwh, 0) AS recovery_ratio
FROM points GROUP BY veh_id, trip
