-- Keys that the load generates are null here.
SELECT
    source_row, invoice_line_no, store, date_key, store_key, item_key, vendor_key, store_since, item_since,
    vendor_since, measures.*
FROM ${resolved_increment}
WHERE reason = 'ambiguous_key'
