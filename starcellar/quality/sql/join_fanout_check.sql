WITH
used AS (
    SELECT
        unnest(['store', 'item', 'vendor']) AS dimension,
        unnest([store_id::VARCHAR, item_id, vendor_id]) AS natural_key
    FROM ${increment}
),
active AS (SELECT dimension, natural_key, count(*) AS active_rows FROM ${dimension_rows} WHERE is_active GROUP BY ALL)
SELECT dimension, natural_key, active_rows, count(*) AS batch_rows, batch_rows * (active_rows - 1) AS extra_rows
FROM used
JOIN active USING (dimension, natural_key)
WHERE active_rows > 1
GROUP BY dimension, natural_key, active_rows
