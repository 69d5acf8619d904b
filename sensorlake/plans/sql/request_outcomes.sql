-- Whether each call is valid, and whether the vehicle or trip that it asks for exists.
SELECT request_id,
    CASE
        WHEN report NOT IN ('vehicle_summary', 'last_position', 'trip_summary', 'trip_timeline',
            'fleet_summary', 'speeding', 'high_rpm') THEN 'unknown_report'
        WHEN report IN ('vehicle_summary', 'last_position') AND veh_id IS NULL
            OR report IN ('trip_summary', 'trip_timeline') AND trip IS NULL
            OR report IN ('fleet_summary', 'speeding', 'high_rpm')
                AND isfinite(threshold) AND threshold < 0
            OR report = 'trip_timeline' AND row_limit NOT BETWEEN 1 AND 5000
            OR report IN ('speeding', 'high_rpm') AND row_limit NOT BETWEEN 1 AND 1000
            THEN 'invalid'
        WHEN report = 'vehicle_summary' AND NOT EXISTS (
                FROM history h WHERE h.veh_id = r.veh_id AND h.trip IS NOT NULL)
            OR report = 'last_position' AND NOT EXISTS (
                FROM history h WHERE h.veh_id = r.veh_id AND h.latitude + h.longitude IS NOT NULL)
            OR report IN ('trip_summary', 'trip_timeline') AND NOT EXISTS (
                FROM history h WHERE h.trip = r.trip)
            THEN 'not_found'
        ELSE 'ok'
    END AS outcome
FROM report_requests r
