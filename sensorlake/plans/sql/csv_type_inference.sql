-- The type that each column of each landed file really has, to spot drifting exporters.
WITH cells AS (
    SELECT file_name, place, equals_header,
        generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields) AS field
    FROM csv_lines
), filled AS (
    SELECT file_name, field_no, trim(field, ' ') AS value
    FROM cells WHERE NOT equals_header AND value <> ''
)
SELECT file_name, field_no, field AS header_name, count(value) AS value_count,
    CASE
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(
            value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Inf|-Inf')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM cells LEFT JOIN filled USING (file_name, field_no)
WHERE place = 1 GROUP BY file_name, field_no, field
