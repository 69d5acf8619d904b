-- Samples recorded more than once, and where their copies differ.
WITH versions AS (SELECT *, count(*) AS copies FROM drive_rows GROUP BY ALL)
SELECT veh_id, trip, timestamp_ms, sum(copies)::BIGINT AS copies, count(*) AS versions,
    [name FOR name IN [
        if(count(DISTINCT [day_num]) > 1, 'day_num', NULL),
        if(count(DISTINCT [latitude]) > 1, 'latitude', NULL),
        if(count(DISTINCT [longitude]) > 1, 'longitude', NULL),
        if(count(DISTINCT [speed_kmh]) > 1, 'speed_kmh', NULL),
        if(count(DISTINCT [maf_g_sec]) > 1, 'maf_g_sec', NULL),
        if(count(DISTINCT [engine_rpm]) > 1, 'engine_rpm', NULL),
        if(count(DISTINCT [absolute_load_pct]) > 1, 'absolute_load_pct', NULL),
        if(count(DISTINCT [outside_air_temp_c]) > 1, 'outside_air_temp_c', NULL),
        if(count(DISTINCT [fuel_rate_l_hr]) > 1, 'fuel_rate_l_hr', NULL),
        if(count(DISTINCT [ac_power_kw]) > 1, 'ac_power_kw', NULL),
        if(count(DISTINCT [ac_power_w]) > 1, 'ac_power_w', NULL),
        if(count(DISTINCT [heater_power_w]) > 1, 'heater_power_w', NULL),
        if(count(DISTINCT [hv_battery_current_a]) > 1, 'hv_battery_current_a', NULL),
        if(count(DISTINCT [hv_battery_soc_pct]) > 1, 'hv_battery_soc_pct', NULL),
        if(count(DISTINCT [hv_battery_voltage_v]) > 1, 'hv_battery_voltage_v', NULL),
        if(count(DISTINCT [short_term_fuel_trim_b1_pct]) > 1, 'short_term_fuel_trim_b1_pct', NULL),
        if(count(DISTINCT [short_term_fuel_trim_b2_pct]) > 1, 'short_term_fuel_trim_b2_pct', NULL),
        if(count(DISTINCT [long_term_fuel_trim_b1_pct]) > 1, 'long_term_fuel_trim_b1_pct', NULL),
        if(count(DISTINCT [long_term_fuel_trim_b2_pct]) > 1, 'long_term_fuel_trim_b2_pct', NULL),
        if(count(DISTINCT [elevation_raw_m]) > 1, 'elevation_raw_m', NULL),
        if(count(DISTINCT [elevation_smoothed_m]) > 1, 'elevation_smoothed_m', NULL),
        if(count(DISTINCT [gradient]) > 1, 'gradient', NULL),
        if(count(DISTINCT [energy_consumption]) > 1, 'energy_consumption', NULL),
        if(count(DISTINCT [matched_latitude]) > 1, 'matched_latitude', NULL),
        if(count(DISTINCT [matched_longitude]) > 1, 'matched_longitude', NULL),
        if(count(DISTINCT [match_type]) > 1, 'match_type', NULL),
        if(count(DISTINCT [speed_limit_class]) > 1, 'speed_limit_class', NULL),
        if(count(DISTINCT [speed_limit_kmh]) > 1, 'speed_limit_kmh', NULL),
        if(count(DISTINCT [speed_limit_dir_kmh]) > 1, 'speed_limit_dir_kmh', NULL),
        if(count(DISTINCT [intersection]) > 1, 'intersection', NULL),
        if(count(DISTINCT [bus_stops]) > 1, 'bus_stops', NULL),
        if(count(DISTINCT [focus_points]) > 1, 'focus_points', NULL)
    ] IF name IS NOT NULL] AS differing_columns
FROM versions GROUP BY veh_id, trip, timestamp_ms HAVING sum(copies) > 1
