SELECT
    least_source_row, invoice_line_no, store, copies, files,
    sum(copies) OVER ()::BIGINT AS duplicated_rows, count(*) OVER () AS duplicated_groups
FROM (
    SELECT
        * EXCLUDE (source_row, file_name, processed_timestamp),
        min(source_row) AS least_source_row, count(*) AS copies, count(DISTINCT file_name) AS files
    FROM staging_sales
    GROUP BY ALL
)
WHERE copies > 1
