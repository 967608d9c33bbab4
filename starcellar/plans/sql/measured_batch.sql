-- The enclosing query's "batch" of parsed rows, de-duplicated within each "scope", filled in and measured.
SELECT
    * REPLACE (
        coalesce(address, 'Unknown') AS address,
        coalesce(city, 'Unknown') AS city,
        coalesce(zipcode, 'Unknown') AS zipcode,
        coalesce(county_number, 'Unknown') AS county_number,
        coalesce(county, 'Unknown') AS county,
        coalesce(category, 'Unknown') AS category,
        coalesce(category_name, 'Unknown') AS category_name
    ),
    n_sale_dollars AS revenue,
    n_state_bottle_cost * n_sale_bottles AS cost,
    (n_state_bottle_retail - n_state_bottle_cost) * n_sale_bottles AS profit,
    n_sale_bottles AS total_bottles_sold,
    n_sale_liters AS total_volume_sold_in_liters,
    if(revenue > 0, round_even(profit / revenue * 100 * 100, 0) / 100, 0) AS profit_margin,
    if(n_sale_bottles > 0, round_even(n_sale_dollars / n_sale_bottles * 100, 0) / 100, 0) AS average_bottle_price,
    if(n_sale_bottles > 0, round_even(n_sale_liters / n_sale_bottles * 100, 0) / 100, 0) AS volume_per_bottle_sold
FROM batch
WINDOW copies AS (PARTITION BY scope, invoice_line_no, store)
QUALIFY count(*) OVER copies = 1 OR row_number() OVER (copies ORDER BY processed_timestamp, file_name, source_row) > 1
