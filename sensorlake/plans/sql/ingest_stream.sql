-- The store after all archived CSV files are ingested.
SELECT
    numbers[1] AS day_num, if(numbers[2] % 1 = 0, TRY_CAST(numbers[2] AS BIGINT), NULL) AS veh_id,
    if(numbers[3] % 1 = 0, TRY_CAST(numbers[3] AS BIGINT), NULL) AS trip,
    numbers[4] AS timestamp_ms, numbers[5] AS latitude, numbers[6] AS longitude,
    numbers[7] AS speed_kmh, numbers[8] AS maf_g_sec, numbers[9] AS engine_rpm,
    numbers[10] AS absolute_load_pct, numbers[11] AS outside_air_temp_c,
    numbers[12] AS fuel_rate_l_hr, numbers[13] AS ac_power_kw, numbers[14] AS ac_power_w,
    numbers[15] AS heater_power_w, numbers[16] AS hv_battery_current_a,
    numbers[17] AS hv_battery_soc_pct, numbers[18] AS hv_battery_voltage_v,
    numbers[19] AS short_term_fuel_trim_b1_pct, numbers[20] AS short_term_fuel_trim_b2_pct,
    numbers[21] AS long_term_fuel_trim_b1_pct, numbers[22] AS long_term_fuel_trim_b2_pct,
    numbers[23] AS elevation_raw_m, numbers[24] AS elevation_smoothed_m, numbers[25] AS gradient,
    numbers[26] AS energy_consumption, numbers[27] AS matched_latitude,
    numbers[28] AS matched_longitude, numbers[29] AS match_type, numbers[30] AS speed_limit_class,
    numbers[31] AS speed_limit_kmh, numbers[32] AS speed_limit_dir_kmh,
    nullif(fields[33], '') AS intersection, nullif(fields[34], '') AS bus_stops,
    nullif(fields[35], '') AS focus_points
FROM csv_numbers WHERE numbers[26] IS NOT NULL AND numbers[7] >= 0
