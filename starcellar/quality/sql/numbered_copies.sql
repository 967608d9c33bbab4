SELECT
    *,
    count(*) OVER line AS copies,
    row_number() OVER (line ORDER BY processed_timestamp, file_name, source_row) AS copy_no,
    lag(source_row) OVER (line ORDER BY processed_timestamp, file_name, source_row) AS previous_source_row
FROM staging_sales
WINDOW line AS (PARTITION BY invoice_line_no, store)
