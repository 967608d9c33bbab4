SELECT
    sales_key, invoice_line_no, store, sale_date, coalesce(strftime(sale_date, '%Y-%m'), 'Unknown') AS sale_month,
    address, city, zipcode, county, itemno, im_desc, category_name, bottle_volume_ml, vendor_no, vendor_name,
    revenue, profit, cost, total_bottles_sold, total_volume_sold_in_liters, profit_margin, average_bottle_price,
    volume_per_bottle_sold
FROM ${flat_facts}
