WITH stored AS ${dimension_rows}
SELECT dimension, min(surrogate_key) AS surrogate_key, natural_key, count(*) - 1 AS removed_rows
FROM stored
WHERE is_active
GROUP BY dimension, natural_key
UNION ALL
SELECT dimension, surrogate_key, natural_key, 0 FROM stored WHERE is_active IS NOT TRUE
