WITH totals AS (
    SELECT
        category_name, year, month(sale_date) AS month, sum(revenue)::DECIMAL(20, 2) AS revenue,
        sum(profit)::DECIMAL(20, 2) AS profit, sum(bottles)::BIGINT AS bottles
    FROM ${reported_facts}
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, p.revenue AS prior_revenue, if(p.revenue > 0, (t.revenue - p.revenue)::DOUBLE / p.revenue, NULL) AS growth
FROM totals t
LEFT JOIN totals p ON p.category_name = t.category_name AND p.month = t.month AND p.year = t.year - 1
