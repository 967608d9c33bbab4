WITH
items AS (
    SELECT itemno, sum(profit)::DECIMAL(20, 2) AS profit FROM ${reported_facts} WHERE itemno IS NOT NULL GROUP BY itemno
),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(profit) OVER best AS through, sum(profit) OVER () AS total
    FROM items
    WHERE profit > 0
    WINDOW best AS (ORDER BY profit DESC, itemno)
)
SELECT
    itemno, place, profit, through::DECIMAL(20, 2) AS cumulative_profit, through::DOUBLE / total AS cumulative_share,
    CASE WHEN through - profit < total * 0.8 THEN 'A' WHEN through - profit < total * 0.95 THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
