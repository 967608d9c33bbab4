SELECT
    sales_key, sale_date, store_key_at_sale, item_key_at_sale,
    store_key_at_sale <> store_key OR item_key_at_sale <> item_key AS moved
FROM (
    SELECT
        *,
        coalesce((
            SELECT last(s.store_key ORDER BY s.start_date, s.store_key) FROM store_dim s
            WHERE s.store_id = f.store AND s.start_date <= sale_date AND (s.end_date IS NULL OR sale_date < s.end_date)
        ), -1) AS store_key_at_sale,
        coalesce((
            SELECT last(i.item_key ORDER BY i.start_date, i.item_key) FROM item_dim i
            WHERE i.itemno = f.itemno AND i.start_date <= sale_date AND (i.end_date IS NULL OR sale_date < i.end_date)
        ), -1) AS item_key_at_sale
    FROM ${flat_facts} f
)
