-- The headers (as record 0) and the numbered non-blank records of the CSV landing files, split into fields.
WITH lines AS (
    SELECT file_name, 0 AS row_in_file, header AS text FROM landing_files WHERE header IS NOT NULL
    UNION ALL
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY record_no), csv_text
    FROM landing_records
    WHERE trim(csv_text, ' ') <> '' AND file_name IN (SELECT file_name FROM landing_files WHERE header IS NOT NULL)
)
SELECT
    file_name,
    row_in_file,
    list_transform(
        regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields,
    list_transform(
        fields,
        lambda field: CASE WHEN field NOT IN (
            '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN field END
    ) AS field_values
FROM lines
WHERE ends_with(file_name, '.csv')
