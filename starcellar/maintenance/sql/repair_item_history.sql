WITH mended AS (
    SELECT
        item_key, itemno, last_value(im_desc IGNORE NULLS) OVER history AS im_desc, start_date,
        lead(start_date) OVER history AS end_date, lead(item_key) OVER history IS NULL AS is_active
    FROM item_dim
    WINDOW history AS (PARTITION BY itemno ORDER BY start_date, item_key)
)
SELECT m.*, (m.im_desc, m.end_date, m.is_active) IS DISTINCT FROM (d.im_desc, d.end_date, d.is_active) AS repaired
FROM mended m
JOIN item_dim d USING (item_key)
