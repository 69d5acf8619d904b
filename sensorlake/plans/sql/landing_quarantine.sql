-- The CSV lines that a strict load refuses, each with its reason.
SELECT file_name, line_no,
    CASE
        WHEN equals_header THEN 'repeated_header'
        WHEN len(fields) <> 35 THEN 'field_count'
        WHEN len([
            field FOR field IN fields[1:32] IF NOT regexp_full_match(
                field, '|NaN|Inf|-Inf| *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        ]) > 0 THEN 'bad_number'
        WHEN numbers[2] % 1 <> 0 OR numbers[3] % 1 <> 0 THEN 'bad_id'
        WHEN numbers[26] IS NULL THEN 'no_energy'
        WHEN numbers[7] IS NULL THEN 'no_speed'
        WHEN numbers[7] < 0 THEN 'negative_speed'
    END AS reason,
    line_text
FROM csv_numbers WHERE reason IS NOT NULL
