-- Energy use by powertrain, speed and slope, to show where driving is costly.
WITH kinds AS (
    SELECT veh_id,
        CASE WHEN max(engine_rpm) > 0 THEN if(count(hv_battery_soc_pct) > 0, 'hybrid', 'combustion')
            ELSE if(count(hv_battery_soc_pct) > 0, 'electric', 'unknown') END AS powertrain
    FROM history GROUP BY veh_id
)
SELECT powertrain, 10 * floor(speed_kmh / 10)::BIGINT AS speed_band_kmh,
    CASE WHEN gradient > 0.01 THEN 'up' WHEN gradient < -0.01 THEN 'down' ELSE 'flat' END AS slope,
    count(*) AS samples, avg(energy_consumption) AS avg_energy,
    count(*) FILTER (energy_consumption < 0) / count(*) AS recovering_share
FROM history JOIN kinds USING (veh_id)
WHERE gradient IS NOT NULL AND energy_consumption IS NOT NULL AND speed_kmh >= 0 GROUP BY ALL
