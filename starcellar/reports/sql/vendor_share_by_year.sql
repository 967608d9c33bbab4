WITH totals AS (
    SELECT year, vendor_no, sum(revenue)::DECIMAL(20, 2) AS revenue, sum(profit)::DECIMAL(20, 2) AS profit
    FROM ${reported_facts}
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    year,
    vendor_no,
    (SELECT last(vendor_name ORDER BY vendor_key) FROM vendor_dim d WHERE is_active AND d.vendor_no = t.vendor_no)
        AS vendor_name,
    revenue,
    profit,
    if(sum(revenue) OVER in_year > 0, revenue::DOUBLE / sum(revenue) OVER in_year, NULL) AS share,
    rank() OVER (in_year ORDER BY revenue DESC) AS place
FROM totals t
WINDOW in_year AS (PARTITION BY year)
