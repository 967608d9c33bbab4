SELECT dimension, natural_key, count(*) AS staged_rows
FROM (
    SELECT
        unnest(['date', 'store', 'item', 'vendor']) AS dimension,
        unnest([sale_date::VARCHAR, store_id::VARCHAR, item_id, vendor_id]) AS natural_key
    FROM ${parsed_feed}
) used
ANTI JOIN ${dimension_rows} known USING (dimension, natural_key)
WHERE natural_key IS NOT NULL
GROUP BY ALL
