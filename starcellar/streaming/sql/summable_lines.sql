-- The staged rows with their dollars and liters in cents; unreadable and oversized amounts are 0.
SELECT
    *,
    coalesce(TRY_CAST(round_even(n_sale_dollars * 100, 0) / 100 AS DECIMAL(10, 2)), 0) AS revenue,
    coalesce(TRY_CAST(round_even(n_sale_liters * 100, 0) / 100 AS DECIMAL(10, 2)), 0) AS liters
FROM ${parsed_feed}
