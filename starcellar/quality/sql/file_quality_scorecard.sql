SELECT
    file_name,
    count(*) AS row_count,
    count(*) FILTER (copy_no > 1) AS repeated_rows,
    count(*) FILTER (list_count([
        invoice_line_no, date, store, name, vendor_no, vendor_name, itemno, im_desc, pack, bottle_volume_ml,
        state_bottle_cost, state_bottle_retail, sale_bottles, sale_dollars, sale_liters, sale_gallons
    ]) < 16) AS incomplete_rows,
    count(*) - count(sale_date) AS undated_rows,
    count(*) FILTER (
        list_count([state_bottle_cost, state_bottle_retail, sale_bottles, sale_dollars, sale_liters, sale_gallons])
        > list_count([
            n_state_bottle_cost, n_state_bottle_retail, n_sale_bottles, n_sale_dollars, n_sale_liters, n_sale_gallons
        ])
    ) AS junk_number_rows,
    count(*) FILTER (processed_timestamp::DATE - sale_date > 45) AS late_rows,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date
FROM ${parsed_feed}
JOIN (SELECT source_row, copy_no FROM ${numbered_copies}) USING (source_row)
GROUP BY file_name
