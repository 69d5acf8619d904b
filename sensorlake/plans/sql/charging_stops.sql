-- Charging between drives, which the loggers don't record themselves.
WITH drives AS (
    SELECT veh_id, trip,
        min([day_num * 86400000 + timestamp_ms, hv_battery_soc_pct]) AS opening,
        max([day_num * 86400000 + timestamp_ms, hv_battery_soc_pct]) AS closing
    FROM drive_rows WHERE day_num IS NOT NULL AND hv_battery_soc_pct IS NOT NULL GROUP BY ALL
)
SELECT veh_id, trip, lag(trip) OVER vehicle AS prev_trip,
    lag(closing[2]) OVER vehicle AS soc_before, opening[2] AS soc_after,
    (opening[1] - lag(closing[1]) OVER vehicle) / 3600000 AS parked_h
FROM drives WINDOW vehicle AS (PARTITION BY veh_id ORDER BY opening[1], trip)
QUALIFY parked_h > 0 AND soc_after - soc_before >= 5
