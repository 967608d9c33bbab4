SELECT *
FROM ${measured_batch}
WHERE COLUMNS([
    'invoice_line_no', 'date', 'store', 'name', 'vendor_no', 'vendor_name', 'itemno', 'im_desc', 'pack',
    'bottle_volume_ml', 'state_bottle_cost', 'state_bottle_retail', 'sale_bottles', 'sale_dollars', 'sale_liters',
    'sale_gallons'
]) IS NOT NULL
