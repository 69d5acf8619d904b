-- The whole history in stable pages, for clients that walk through all of it.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY
        veh_id NULLS FIRST, trip NULLS FIRST, timestamp_ms NULLS FIRST, day_num NULLS FIRST,
        latitude NULLS FIRST, longitude NULLS FIRST, speed_kmh NULLS FIRST, maf_g_sec NULLS FIRST,
        engine_rpm NULLS FIRST, absolute_load_pct NULLS FIRST, outside_air_temp_c NULLS FIRST,
        fuel_rate_l_hr NULLS FIRST, ac_power_kw NULLS FIRST, ac_power_w NULLS FIRST,
        heater_power_w NULLS FIRST, hv_battery_current_a NULLS FIRST,
        hv_battery_soc_pct NULLS FIRST, hv_battery_voltage_v NULLS FIRST,
        short_term_fuel_trim_b1_pct NULLS FIRST, short_term_fuel_trim_b2_pct NULLS FIRST,
        long_term_fuel_trim_b1_pct NULLS FIRST, long_term_fuel_trim_b2_pct NULLS FIRST,
        elevation_raw_m NULLS FIRST, elevation_smoothed_m NULLS FIRST, gradient NULLS FIRST,
        energy_consumption NULLS FIRST, matched_latitude NULLS FIRST,
        matched_longitude NULLS FIRST, match_type NULLS FIRST, speed_limit_class NULLS FIRST,
        speed_limit_kmh NULLS FIRST, speed_limit_dir_kmh NULLS FIRST, intersection NULLS FIRST,
        bus_stops NULLS FIRST, focus_points NULLS FIRST
    ) - 1 AS position
    FROM history
)
SELECT position // 500 + 1 AS page_no, (position % 500 + 1)::INTEGER AS row_in_page,
    * EXCLUDE (position)
FROM numbered
