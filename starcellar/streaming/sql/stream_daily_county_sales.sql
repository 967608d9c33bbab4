WITH counties AS (SELECT store_id, last(county ORDER BY store_key) AS county FROM store_dim WHERE is_active GROUP BY 1)
SELECT
    sale_date, coalesce(counties.county, 'Unknown') AS county, count(*) AS line_count,
    sum(revenue)::DECIMAL(20, 2) AS revenue, sum(liters)::DECIMAL(20, 2) AS liters
FROM ${summable_lines}
LEFT JOIN counties USING (store_id)
WHERE sale_date IS NOT NULL
GROUP BY 1, 2
