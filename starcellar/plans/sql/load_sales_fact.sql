-- Keys that the load generates are null here.
SELECT
    source_row, NULL::BIGINT AS sales_key, invoice_line_no, store, date_key, store_key, item_key, vendor_key,
    store_since, item_since, vendor_since, measures.*, processed_timestamp
FROM ${resolved_increment}
WHERE reason IS NULL
