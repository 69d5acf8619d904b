-- How each landed file's header differs from the schema, before the ingest misreads it.
WITH files AS (
    SELECT file_name, count(*) FILTER (place > 1) AS data_lines,
        coalesce(arg_min(fields, place), []) AS names
    FROM (SELECT DISTINCT file_name FROM landing_lines) LEFT JOIN csv_lines USING (file_name)
    GROUP BY file_name
)
SELECT file_name, data_lines,
    [name FOR name IN headers IF NOT list_contains(names, name)] AS missing_headers,
    [name FOR name IN names IF NOT list_contains(headers, name)] AS unknown_headers,
    CASE WHEN names = headers THEN 'ok' WHEN len(missing_headers) > 0 THEN 'missing_columns'
        WHEN len(names) > 35 THEN 'extra_columns' ELSE 'reordered' END AS verdict
FROM files, raw_headers
