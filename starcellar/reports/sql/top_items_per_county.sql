SELECT
    year, county, row_number() OVER (PARTITION BY year, county ORDER BY sum(revenue) DESC, itemno) AS place, itemno,
    sum(revenue)::DECIMAL(20, 2) AS revenue, sum(bottles)::BIGINT AS bottles
FROM ${reported_facts}
WHERE sale_date IS NOT NULL AND itemno IS NOT NULL
GROUP BY year, county, itemno
QUALIFY place <= 5
