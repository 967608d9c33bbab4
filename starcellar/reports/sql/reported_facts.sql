-- The facts as reports count them: null measures are 0, and missing labels 'Unknown'.
SELECT
    sales_key, invoice_line_no, invoice, store, sale_date, itemno, average_bottle_price,
    year(sale_date) AS year, year(sale_date) || '-Q' || quarter(sale_date) AS year_quarter,
    coalesce(county, 'Unknown') AS county, coalesce(city, 'Unknown') AS city,
    coalesce(category_name, 'Unknown') AS category_name, coalesce(vendor_no, 'Unknown') AS vendor_no,
    coalesce(revenue, 0) AS revenue, coalesce(profit, 0) AS profit, coalesce(total_bottles_sold, 0) AS bottles,
    coalesce(total_volume_sold_in_liters, 0) AS liters
FROM ${flat_facts}
