-- Landed files that repeat earlier ones, whose rows the ingest would store twice.
WITH data AS (
    SELECT *, min(file_name) OVER (PARTITION BY line_text) < file_name AS seen
    FROM csv_lines WHERE place > 1
)
SELECT file_name, count(*) AS data_lines,
    min(file_name) OVER (PARTITION BY list(line_text ORDER BY line_no)) AS first_copy,
    count(*) FILTER (seen) AS seen_lines
FROM data GROUP BY file_name
