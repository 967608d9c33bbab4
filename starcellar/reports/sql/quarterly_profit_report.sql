SELECT
    year(date) AS year, quarter(date) AS quarter, year(date) || '-Q' || quarter(date) AS year_quarter,
    sum(profit) AS profit, sum(total_bottles_sold) AS total_bottles_sold
FROM ${analysis_sale_measures}
WHERE date IS NOT NULL
GROUP BY ALL
