SELECT
    date_key, date, year(date) AS year, month(date) AS month, day(date) AS day, quarter(date) AS quarter,
    dayname(date) AS weekday, count(*) AS recovered_facts, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS recovered_revenue
FROM (SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS date FROM sales_fact) ANTI JOIN date_dim USING (date_key)
WHERE date_key BETWEEN 10000000 AND 99999999 AND date IS NOT NULL
GROUP BY date_key, date
