SELECT source_row, invoice_line_no, store, COLUMNS('^n_(.*)') AS "\1"
FROM ${deduplicated_feed}
WHERE COLUMNS('^n_') < 1
