SELECT
    side, row_number() OVER (PARTITION BY side ORDER BY processed_timestamp, file_name, source_row) AS position,
    source_row, file_name, processed_timestamp, invoice_line_no, date, store, itemno, sale_dollars
FROM (
    (SELECT 'head' AS side, * FROM staging_sales ORDER BY processed_timestamp, file_name, source_row LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM staging_sales ORDER BY processed_timestamp DESC, file_name DESC, source_row DESC LIMIT 5)
)
