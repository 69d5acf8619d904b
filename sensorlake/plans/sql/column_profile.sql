-- Gaps, range and spread of every reading column, as a first look at the history.
SELECT column_name, count(*) - count(value) AS null_count,
    count(*) FILTER (isnan(value)) AS nan_count, count(*) FILTER (isinf(value)) AS infinite_count,
    count(finite) AS finite_count, min(finite) AS min_value, max(finite) AS max_value,
    avg(finite) AS mean_value, stddev_pop(finite) AS stddev_value
FROM (
    SELECT column_name, value, if(isfinite(value), value, NULL) AS finite
    FROM sensor_samples UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        COLUMNS(* EXCLUDE (veh_id, trip, intersection, bus_stops, focus_points))))
)
GROUP BY column_name
