SELECT
    source_row, invoice_line_no, sale_date AS date, store, address, city, zipcode, county_number, county, category,
    category_name, vendor_no, itemno, revenue, cost, profit, total_bottles_sold, total_volume_sold_in_liters,
    profit_margin, average_bottle_price, volume_per_bottle_sold
FROM ${deduplicated_feed}
WHERE COLUMNS('^n_') > 1
