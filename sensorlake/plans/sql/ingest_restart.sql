-- What each run of a restarted ingest stored, file by file.
WITH runs AS (
    SELECT file_name, ntile(2) OVER (ORDER BY file_name)::INTEGER AS run_no
    FROM landing_lines GROUP BY file_name
)
SELECT file_name, run_no, count(*) AS stored_rows, sum(numbers[7]) AS speed_sum
FROM csv_numbers JOIN runs USING (file_name)
WHERE numbers[26] IS NOT NULL AND numbers[7] >= 0 GROUP BY file_name, run_no
