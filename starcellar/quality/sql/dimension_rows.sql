SELECT
    'date' AS dimension, date_key AS surrogate_key, date::VARCHAR AS natural_key,
    NULL::DATE AS start_date, NULL::DATE AS end_date, true AS is_active
FROM date_dim
UNION ALL SELECT 'store', store_key, store_id::VARCHAR, start_date, end_date, is_active FROM store_dim
UNION ALL SELECT 'item', item_key, itemno, start_date, end_date, is_active FROM item_dim
UNION ALL SELECT 'vendor', vendor_key, vendor_no, start_date, end_date, is_active FROM vendor_dim
