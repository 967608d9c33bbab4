SELECT source_row, column_name, file_name, raw_value
FROM ${feed_cells}
JOIN staging_sales USING (source_row)
WHERE CASE
    WHEN column_name IN ('state_bottle_cost', 'state_bottle_retail')
        THEN regexp_full_match(regexp_replace(regexp_replace(raw_value, '\.', ''), '-', ''), '[0-9]+')
    WHEN column_name IN ('store', 'itemno', 'vendor_no') THEN regexp_full_match(replace(raw_value, '-', ''), '[0-9]+')
    ELSE true
END IS NOT TRUE
