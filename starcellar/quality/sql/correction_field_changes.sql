WITH cells AS ${feed_cells}
SELECT
    line.source_row, later.column_name, previous_source_row, invoice_line_no, store,
    earlier.raw_value AS old_value, later.raw_value AS new_value
FROM ${numbered_copies} line
JOIN cells later ON later.source_row = line.source_row
JOIN cells earlier ON earlier.source_row = previous_source_row AND earlier.column_name = later.column_name
WHERE invoice_line_no IS NOT NULL AND store IS NOT NULL AND old_value IS DISTINCT FROM new_value
