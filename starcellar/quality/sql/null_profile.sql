WITH cells AS (SELECT *, bool_or(raw_value IS NULL) OVER (PARTITION BY source_row) AS incomplete FROM ${feed_cells})
SELECT
    column_name,
    count(*) - count(raw_value) AS null_count,
    count(raw_value) AS non_null_count,
    null_count > 0 AS has_nulls,
    count(*) FILTER (incomplete) AS incomplete_rows,
    count(raw_value) FILTER (incomplete) AS filled_in_incomplete
FROM cells
GROUP BY column_name
