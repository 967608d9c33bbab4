WITH
batch AS (SELECT *, 0 AS scope FROM ${parsed_feed} WHERE processed_timestamp > ${high_water_mark}),
sales AS ${cleaned_batch},
resolved AS ${resolved_sales},
opened AS (
    SELECT 'stores' AS dimension, store_id IN (SELECT store_id FROM store_dim WHERE is_active) AS changed
    FROM ${merged_stores} WHERE store_key IS NULL
    UNION ALL
    SELECT 'items', itemno IN (SELECT itemno FROM item_dim WHERE is_active) FROM ${merged_items} WHERE item_key IS NULL
    UNION ALL
    SELECT 'vendors', vendor_no IN (SELECT vendor_no FROM vendor_dim WHERE is_active)
    FROM ${merged_vendors} WHERE vendor_key IS NULL
),
sizes AS (
    SELECT
        (SELECT count(*) FROM batch) AS staged,
        (SELECT count(*) FROM ${measured_batch}) AS deduplicated,
        (SELECT count(*) FROM sales) AS cleaned
)
SELECT 'read' AS metric, staged AS total FROM sizes
UNION ALL SELECT 'dropped_duplicate', staged - deduplicated FROM sizes
UNION ALL SELECT 'dropped_incomplete', deduplicated - cleaned FROM sizes
UNION ALL SELECT 'transformed', cleaned FROM sizes
UNION ALL SELECT 'rejected', count(reason) FROM resolved
UNION ALL SELECT 'loaded', count(*) - count(reason) FROM resolved
UNION ALL SELECT 'new_dates', count(*) - (SELECT count(*) FROM date_dim) FROM ${merged_dates}
UNION ALL
SELECT if(kinds.changed, 'changed_', 'new_') || kinds.dimension, count(opened.dimension)
FROM (SELECT dimension, unnest([false, true]) AS changed FROM unnest(['stores', 'items', 'vendors']) t(dimension)) kinds
LEFT JOIN opened ON opened.dimension = kinds.dimension AND opened.changed = kinds.changed
GROUP BY ALL
