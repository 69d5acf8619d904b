-- Cooling and heating power by outside temperature.
SELECT 5 * floor(outside_air_temp_c / 5)::BIGINT AS temp_band_c, count(*) AS samples,
    count(DISTINCT veh_id) AS vehicles, avg(cooling) AS avg_cooling_w,
    avg(heater_power_w) AS avg_heating_w,
    count(*) FILTER (cooling > 0 OR heater_power_w > 0) / count(*) AS active_share
FROM (SELECT *, coalesce(ac_power_w, 1000 * ac_power_kw) AS cooling FROM history)
WHERE outside_air_temp_c IS NOT NULL AND coalesce(cooling, heater_power_w) IS NOT NULL
GROUP BY temp_band_c
