SELECT sales_key, column_name, found_value, invoice_line_no
FROM sales_fact
UNPIVOT (found_value FOR column_name IN (store, date_key, store_key, item_key, vendor_key, total_bottles_sold))
WHERE contains(found_value::VARCHAR, '4849')
