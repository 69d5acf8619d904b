-- How far GPS positions lie from the road map.
WITH offsets AS (
    SELECT match_type, speed_limit_class,
        CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude, longitude) <> (0, 0)
            AND abs(matched_latitude) <= 90 AND abs(matched_longitude) <= 180
            AND (matched_latitude, matched_longitude) <> (0, 0)
        THEN 2 * 6371000 * asin(sqrt(least(1,
            sin(radians(matched_latitude - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(matched_latitude))
                * sin(radians(matched_longitude - longitude) / 2) ^ 2))) END AS metres
    FROM history
), ranked AS (
    SELECT *,
        100 * count(metres) OVER (kind ORDER BY metres) >= 95 * count(metres) OVER kind AS tail
    FROM offsets WINDOW kind AS (PARTITION BY match_type, speed_limit_class)
)
SELECT match_type, speed_limit_class, count(*) AS samples, count(metres) AS compared,
    avg(metres) AS mean_offset_m, min(metres) FILTER (tail) AS p95_offset_m,
    count(*) FILTER (metres > 50) AS far_rows
FROM ranked GROUP BY match_type, speed_limit_class
