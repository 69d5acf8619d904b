-- Litres burnt on each drive, estimated from air flow.
SELECT veh_id, trip, count(*) AS samples, count(*) FILTER (maf_g_sec >= 0) AS air_flow_samples,
    round(sum(maf_g_sec) FILTER (maf_g_sec >= 0) / 14.7 / 740, 4) AS estimated_fuel
FROM history GROUP BY veh_id, trip
