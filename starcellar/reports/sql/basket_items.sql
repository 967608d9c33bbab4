SELECT DISTINCT dense_rank() OVER (ORDER BY store, invoice) AS basket, itemno
FROM ${reported_facts}
WHERE itemno IS NOT NULL AND store <> -1 AND bottles > 0
