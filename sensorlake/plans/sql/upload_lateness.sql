-- How long samples take to arrive, and so how long a report may still change.
SELECT landed_on, count(DISTINCT file_name) AS files, count(*) AS row_count,
    count(*) - count(delay_h) AS undated_rows, count(*) FILTER (delay_h > 48) AS late_rows,
    median(delay_h) AS median_delay_h, max(delay_h) AS max_delay_h
FROM (SELECT *, (landed_ms - clock) / 3600000 AS delay_h FROM timed_uploads) GROUP BY landed_on
