WITH members AS (SELECT *, count(*) OVER (PARTITION BY itemno) AS holders FROM ${basket_items})
SELECT
    a.itemno AS item_a, b.itemno AS item_b, count(*) AS baskets, a.holders AS baskets_a, b.holders AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.holders * b.holders) AS lift
FROM members a
JOIN members b ON a.basket = b.basket AND a.itemno < b.itemno
GROUP BY a.itemno, b.itemno, a.holders, b.holders
HAVING baskets >= 3
