SELECT * FROM (
    SELECT
        source_row,
        unnest(['sale_dollars', 'sale_liters']) AS column_name,
        invoice_line_no,
        store,
        unnest([n_sale_dollars, n_sale_liters]) AS stated,
        unnest([n_state_bottle_retail * n_sale_bottles, n_bottle_volume_ml * n_sale_bottles / 1000]) AS expected
    FROM ${parsed_feed}
)
WHERE abs(stated - expected) > 0.015
