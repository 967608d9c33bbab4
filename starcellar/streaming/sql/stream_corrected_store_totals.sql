WITH counted AS (
    SELECT *, count(*) OVER line AS copies
    FROM ${summable_lines}
    WHERE invoice_line_no IS NOT NULL AND store_id IS NOT NULL
    WINDOW line AS (PARTITION BY invoice_line_no, store_id)
    QUALIFY row_number() OVER (line ORDER BY processed_timestamp, file_name, source_row) = copies
)
SELECT
    store_id, strftime(sale_date, '%Y-%m') AS sale_month, count(*) AS line_count,
    count(*) FILTER (copies > 1) AS resent_lines, sum(revenue)::DECIMAL(20, 2) AS revenue
FROM counted
WHERE sale_date IS NOT NULL
GROUP BY ALL
