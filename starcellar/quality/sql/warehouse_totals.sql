-- For a folder of given tables, which has no rejects yet.
SELECT 'sales_fact' AS table_name, count(*) AS row_count, NULL::BIGINT AS active_rows,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue
FROM sales_fact
UNION ALL SELECT 'staging_sales', count(*), NULL, NULL FROM staging_sales
UNION ALL SELECT 'processed_files', count(*), NULL, NULL FROM processed_files
UNION ALL SELECT 'date_dim', count(*), NULL, NULL FROM date_dim
UNION ALL SELECT 'store_dim', count(*), count(*) FILTER (is_active), NULL FROM store_dim
UNION ALL SELECT 'item_dim', count(*), count(*) FILTER (is_active), NULL FROM item_dim
UNION ALL SELECT 'vendor_dim', count(*), count(*) FILTER (is_active), NULL FROM vendor_dim
UNION ALL SELECT 'rejects', 0, NULL, NULL
