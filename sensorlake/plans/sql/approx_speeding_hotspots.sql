-- The map cells with a notable share of all speeding.
SELECT floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x,
    count(*) AS speeding_records, sum(count(*)) OVER ()::BIGINT AS total_records
FROM located WHERE speed_kmh > 80
GROUP BY cell_y, cell_x QUALIFY 1000 * speeding_records > total_records
