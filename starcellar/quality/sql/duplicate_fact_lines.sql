WITH aged AS (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_line_no, store ORDER BY processed_timestamp DESC NULLS LAST, sales_key DESC
    ) AS age
    FROM sales_fact
)
SELECT
    invoice_line_no, store, count(*) AS facts, min(sales_key) FILTER (age = 1) AS latest_sales_key,
    coalesce(sum(revenue) FILTER (age > 1), 0)::DECIMAL(20, 2) AS superseded_revenue
FROM aged
GROUP BY invoice_line_no, store
HAVING facts > 1
