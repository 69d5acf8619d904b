-- The one-second fuel estimate beside timed and reported fuel, to show its error.
WITH points AS (
    SELECT veh_id, lead(timestamp_ms) OVER drive - timestamp_ms AS gap,
        if(gap <= 10000, gap / 1000, 0) AS lasts,
        max(maf_g_sec) FILTER (maf_g_sec >= 0) AS air,
        max(fuel_rate_l_hr) FILTER (fuel_rate_l_hr >= 0) AS rate
    FROM drive_rows GROUP BY veh_id, trip, timestamp_ms
    WINDOW drive AS (PARTITION BY veh_id, trip ORDER BY timestamp_ms)
)
SELECT veh_id, sum(lasts) AS logged_s, sum(air) / 14.7 / 740 AS assumed_fuel_l,
    sum(air * lasts) / 14.7 / 740 AS timed_fuel_l, sum(rate * lasts) / 3600 AS reported_fuel_l
FROM points GROUP BY veh_id
