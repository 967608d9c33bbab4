SELECT
    dimension, natural_key, count(*) AS row_count, count(*) FILTER (is_active) AS active_rows,
    active_rows > 1 AS is_conflict
FROM ${dimension_rows}
GROUP BY dimension, natural_key
HAVING row_count > 1
