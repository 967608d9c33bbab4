SELECT *, count(*) OVER line - 1 AS superseded_rows
FROM sales_fact
WINDOW line AS (PARTITION BY invoice_line_no, store)
QUALIFY row_number() OVER (line ORDER BY processed_timestamp DESC NULLS LAST, sales_key DESC) = 1
