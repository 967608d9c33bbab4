-- The date dimension after the enclosing query's "sales".
SELECT * FROM date_dim
UNION ALL
SELECT DISTINCT
    strftime(sale_date, '%Y%m%d')::BIGINT, sale_date, year(sale_date), month(sale_date), day(sale_date),
    quarter(sale_date), dayname(sale_date)
FROM sales
WHERE sale_date IS NOT NULL AND sale_date NOT IN (SELECT date FROM date_dim)
