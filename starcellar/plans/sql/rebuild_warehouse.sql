WITH batch AS (SELECT *, 0 AS scope FROM ${parsed_feed} WHERE processed_timestamp > TIMESTAMP '1900-01-01')
SELECT
    source_row, invoice_line_no, store, sale_date, dayname(sale_date) AS weekday, address, county, itemno, im_desc,
    state_bottle_retail, vendor_no, vendor_name, measures.*
FROM ${first_load}
