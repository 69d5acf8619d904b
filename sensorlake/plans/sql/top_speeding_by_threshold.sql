-- The top speeding vehicle at each threshold that the dashboard was asked for.
WITH asked AS (
    SELECT if(isfinite(threshold), threshold, 80) AS threshold, count(*) AS requests
    FROM report_requests WHERE report = 'fleet_summary' GROUP BY 1
), speeders AS (
    SELECT threshold, count(*) OVER (PARTITION BY threshold) AS vehicles, veh_id, count(*) AS events
    FROM asked JOIN history ON speed_kmh > threshold AND veh_id IS NOT NULL
    GROUP BY threshold, veh_id
    QUALIFY row_number() OVER (PARTITION BY threshold ORDER BY count(*) DESC, veh_id) = 1
)
SELECT threshold, requests, coalesce(vehicles, 0) AS speeding_vehicles, veh_id, events
FROM asked LEFT JOIN speeders USING (threshold) WHERE threshold >= 0
