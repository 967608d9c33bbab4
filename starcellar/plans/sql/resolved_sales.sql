-- The enclosing query's "sales" in stored types, with the first active version of each id and any reason to reject.
WITH
stores AS (SELECT *, count(*) OVER (PARTITION BY store_id) AS actives FROM ${merged_stores} WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY store_key) = 1),
items AS (SELECT *, count(*) OVER (PARTITION BY itemno) AS actives FROM ${merged_items} WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY itemno ORDER BY item_key) = 1),
vendors AS (SELECT *, count(*) OVER (PARTITION BY vendor_no) AS actives FROM ${merged_vendors} WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY vendor_no ORDER BY vendor_key) = 1),
dates AS (SELECT date, max(date_key) AS date_key FROM ${merged_dates} GROUP BY date),
rounded AS (
    SELECT
        *,
        list_transform(
            [revenue, profit, cost, total_volume_sold_in_liters, average_bottle_price, volume_per_bottle_sold],
            lambda amount: coalesce(round_even(amount * 100, 0) / 100, -1)
        ) AS amounts,
        list_transform(amounts, lambda amount: TRY_CAST(amount AS DECIMAL(10, 2))) AS money
    FROM sales
)
SELECT
    r.source_row, r.file_name, r.processed_timestamp AS staged_at, r.invoice_line_no,
    coalesce(r.store_id, -1) AS store, r.sale_date, d.date_key,
    if(r.store_id IS NULL, -1, s.store_key) AS store_key, i.item_key, v.vendor_key,
    s.start_date AS store_since, i.start_date AS item_since, v.start_date AS vendor_since,
    s.store_id, s.address, s.county, i.itemno, i.im_desc, i.state_bottle_retail, v.vendor_no, v.vendor_name,
    {
        revenue: money[1],
        profit: money[2],
        cost: money[3],
        total_bottles_sold: coalesce(TRY_CAST(trunc(total_bottles_sold) AS BIGINT), -1),
        total_volume_sold_in_liters: money[4],
        profit_margin: least(greatest(coalesce(profit_margin, -1), -999.99), 999.99)::DECIMAL(5, 2),
        average_bottle_price: money[5],
        volume_per_bottle_sold: money[6]
    } AS measures,
    TIMESTAMP '2024-02-01' AS processed_timestamp,
    CASE
        WHEN r.sale_date IS NULL THEN 'bad_date'
        WHEN list_max(list_transform(amounts, lambda amount: abs(amount))) > 99999999.99 THEN 'overflow'
        WHEN greatest(s.actives, i.actives, v.actives) > 1 THEN 'ambiguous_key'
    END AS reason
FROM rounded r
LEFT JOIN dates d ON d.date = r.sale_date
LEFT JOIN stores s ON s.store_id = r.store_id
LEFT JOIN items i ON i.itemno = r.item_id
LEFT JOIN vendors v ON v.vendor_no = r.vendor_id
