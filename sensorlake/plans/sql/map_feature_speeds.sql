-- How vehicles slow down and stand at junctions, bus stops and road features.
WITH labelled AS (
    SELECT 'intersection' AS kind, lower(trim(intersection, ' ')) AS label, veh_id, speed_kmh
    FROM history
    UNION ALL
    SELECT 'bus_stop', lower(trim(bus_stops, ' ')), veh_id, speed_kmh FROM history
    UNION ALL
    SELECT 'focus_point',
        unnest(list_distinct([lower(trim(piece, ' ')) FOR piece IN split(focus_points, ';')])),
        veh_id, speed_kmh
    FROM history
)
SELECT kind, label, count(*) AS samples, count(DISTINCT veh_id) AS vehicles,
    avg(speed_kmh) AS avg_speed_kmh, count(*) FILTER (speed_kmh = 0) / count(*) AS stopped_share
FROM labelled WHERE speed_kmh >= 0 AND label <> '' GROUP BY kind, label
