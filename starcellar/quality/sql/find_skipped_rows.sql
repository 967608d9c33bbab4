WITH batch AS (SELECT *, 0 AS scope FROM ${parsed_feed} WHERE processed_timestamp <= ${high_water_mark})
SELECT * FROM (
    SELECT source_row, file_name, invoice_line_no, coalesce(store_id, -1) AS store, sale_date, revenue
    FROM ${cleaned_batch}
    WHERE sale_date IS NOT NULL
) passed
ANTI JOIN sales_fact USING (invoice_line_no, store)
