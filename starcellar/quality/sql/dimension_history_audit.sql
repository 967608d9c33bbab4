WITH chained AS (
    SELECT *, lead(start_date) OVER (
        PARTITION BY dimension, natural_key ORDER BY start_date, end_date NULLS LAST, surrogate_key
    ) AS next_start
    FROM ${dimension_rows}
    WHERE dimension <> 'date'
)
SELECT
    dimension,
    natural_key,
    count(*) AS versions,
    count(*) FILTER (is_active) AS active_rows,
    count(*) FILTER (end_date < next_start) AS gaps,
    count(next_start) FILTER (end_date IS NULL OR end_date > next_start) AS "overlaps",
    count(*) FILTER (is_active IS NULL OR is_active = (end_date IS NOT NULL)) AS flag_conflicts
FROM chained
GROUP BY dimension, natural_key
HAVING active_rows <> 1 OR gaps > 0 OR "overlaps" > 0 OR flag_conflicts > 0
