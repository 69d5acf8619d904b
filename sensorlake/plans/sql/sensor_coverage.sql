-- Which sensors every vehicle reports, and the powertrain that they reveal.
SELECT veh_id, count(*) AS samples, count(latitude + longitude) / count(*) AS gps_share,
    count(speed_kmh) / count(*) AS speed_share, count(engine_rpm) / count(*) AS rpm_share,
    count(maf_g_sec) / count(*) AS maf_share, count(hv_battery_soc_pct) / count(*) AS battery_share,
    CASE WHEN max(engine_rpm) > 0 THEN if(battery_share > 0, 'hybrid', 'combustion')
        ELSE if(battery_share > 0, 'electric', 'unknown') END AS powertrain
FROM history WHERE veh_id IS NOT NULL GROUP BY veh_id
