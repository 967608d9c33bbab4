SELECT
    *,
    sum(revenue) OVER (PARTITION BY store ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING)::DECIMAL(20, 2)
        AS revenue_28_days,
    sum(revenue) OVER (PARTITION BY store, year(sale_date) ORDER BY sale_date)::DECIMAL(20, 2) AS revenue_year_to_date
FROM (
    SELECT store, sale_date, sum(revenue)::DECIMAL(20, 2) AS revenue
    FROM ${reported_facts}
    WHERE sale_date IS NOT NULL AND store <> -1
    GROUP BY ALL
)
