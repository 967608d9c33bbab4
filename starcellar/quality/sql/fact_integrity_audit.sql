WITH
pointers AS (
    SELECT
        coalesce(processed_timestamp::DATE::VARCHAR, 'Unknown') AS load_day,
        revenue,
        unnest(['date', 'store', 'item', 'vendor']) AS dimension,
        unnest([date_key, store_key, item_key, vendor_key]) AS surrogate_key
    FROM sales_fact
),
known AS (SELECT DISTINCT dimension, surrogate_key, true AS found FROM ${dimension_rows})
SELECT
    load_day,
    dimension,
    count(*) AS facts,
    count(*) FILTER (surrogate_key = -1) AS missed,
    count(*) FILTER (surrogate_key <> -1 AND found IS NULL) AS dangling,
    coalesce(sum(revenue) FILTER (surrogate_key = -1 OR found IS NULL), 0)::DECIMAL(20, 2) AS affected_revenue
FROM pointers
LEFT JOIN known USING (dimension, surrogate_key)
GROUP BY load_day, dimension
