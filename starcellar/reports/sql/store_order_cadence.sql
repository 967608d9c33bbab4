WITH
days AS (
    SELECT store, sale_date, sale_date - lag(sale_date) OVER (PARTITION BY store ORDER BY sale_date) AS gap
    FROM ${reported_facts}
    WHERE sale_date IS NOT NULL AND store <> -1 AND bottles > 0
    GROUP BY store, sale_date
),
stores AS (
    SELECT
        store, count(*) AS order_days, min(sale_date) AS first_order, max(sale_date) AS last_order,
        median(gap) AS median_gap, max(gap) AS longest_gap
    FROM days
    GROUP BY store
)
SELECT
    *, max(last_order) OVER () - last_order AS days_silent,
    days_silent > 90 AND days_silent > 3 * coalesce(median_gap, 0) AS lapsed
FROM stores
