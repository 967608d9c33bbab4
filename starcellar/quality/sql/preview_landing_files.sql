WITH
lines AS ${csv_fields},
headers AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS column_name
    FROM lines
    WHERE row_in_file = 0
)
SELECT file_name, row_in_file, position, column_name, field_values[position] AS field_value
FROM lines
JOIN headers USING (file_name)
WHERE row_in_file BETWEEN 1 AND 5 AND position <= 24
