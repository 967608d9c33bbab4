SELECT
    source_row, invoice_line_no, sale_date AS date, store, address, city, zipcode, county_number, county, category,
    category_name, vendor_no, vendor_name, itemno, im_desc, revenue, cost, profit, total_bottles_sold,
    total_volume_sold_in_liters, profit_margin, average_bottle_price, volume_per_bottle_sold
FROM ${increment}
