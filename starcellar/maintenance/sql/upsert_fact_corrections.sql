WITH
incoming AS (
    SELECT * FROM ${resolved_increment}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY invoice_line_no, store ORDER BY staged_at DESC, file_name DESC, source_row DESC
    ) = 1
),
lines AS (SELECT invoice_line_no, store, min(sales_key) AS prior_sales_key FROM sales_fact GROUP BY ALL)
SELECT
    prior_sales_key, if(prior_sales_key IS NULL, 'inserted', 'updated') AS action, invoice_line_no, store, date_key,
    measures.*, processed_timestamp
FROM incoming
LEFT JOIN lines USING (invoice_line_no, store)
UNION ALL
SELECT sales_key, 'kept', * EXCLUDE (sales_key, store_key, item_key, vendor_key)
FROM sales_fact
ANTI JOIN incoming USING (invoice_line_no, store)
