WITH changes AS (
    SELECT
        item_key, itemno, start_date AS change_date,
        lag(state_bottle_retail) OVER (PARTITION BY itemno ORDER BY start_date, item_key) AS old_price,
        state_bottle_retail AS new_price
    FROM item_dim
    QUALIFY old_price > 0 AND new_price > 0 AND old_price <> new_price
)
SELECT
    changes.*,
    coalesce(sum(bottles) FILTER (sale_date - change_date BETWEEN -56 AND -1), 0)::BIGINT AS bottles_before,
    coalesce(sum(bottles) FILTER (sale_date - change_date BETWEEN 0 AND 55), 0)::BIGINT AS bottles_after
FROM changes
LEFT JOIN ${reported_facts} USING (itemno)
GROUP BY ALL
