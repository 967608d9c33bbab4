WITH
members AS ${basket_items},
bounds AS (SELECT count(DISTINCT basket) AS total, greatest(5, total / 2000) AS needed FROM members),
pairs AS (
    SELECT basket, [a.itemno, b.itemno] AS items FROM members a JOIN members b USING (basket) WHERE a.itemno < b.itemno
    QUALIFY count(*) OVER (PARTITION BY a.itemno, b.itemno) >= (SELECT needed FROM bounds)
),
triples AS (
    SELECT basket, list_append(s.items, itemno) AS items FROM pairs s JOIN members USING (basket)
    WHERE s.items[-1] < itemno
    QUALIFY count(*) OVER (PARTITION BY s.items, itemno) >= (SELECT needed FROM bounds)
),
quadruples AS (
    SELECT basket, list_append(s.items, itemno) AS items FROM triples s JOIN members USING (basket)
    WHERE s.items[-1] < itemno
    QUALIFY count(*) OVER (PARTITION BY s.items, itemno) >= (SELECT needed FROM bounds)
)
SELECT
    array_to_string(items, '|') AS item_set, len(items) AS set_size, count(*) AS baskets,
    count(*) / (SELECT total FROM bounds) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY items
