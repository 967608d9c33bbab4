WITH centred AS (
    SELECT
        category_name,
        itemno,
        ln(average_bottle_price) - avg(ln(average_bottle_price)) OVER item AS x,
        ln(bottles) - avg(ln(bottles)) OVER item AS y,
        count(DISTINCT average_bottle_price) OVER item AS prices
    FROM ${reported_facts}
    WHERE itemno IS NOT NULL AND bottles > 0 AND average_bottle_price > 1
    WINDOW item AS (PARTITION BY category_name, itemno)
)
SELECT
    category_name, count(*) AS line_count, count(DISTINCT itemno) AS item_count,
    if(max(prices) > 1, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred
GROUP BY category_name
