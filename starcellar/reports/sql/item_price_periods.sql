WITH
prices AS (
    SELECT item_id, sale_date, last(n_state_bottle_retail ORDER BY processed_timestamp, file_name, source_row) AS price
    FROM ${parsed_feed}
    WHERE item_id IS NOT NULL AND sale_date IS NOT NULL AND n_state_bottle_retail > 0
    GROUP BY item_id, sale_date
),
changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY item_id ORDER BY sale_date) AS changed FROM prices
),
periods AS (SELECT *, sum(changed::INT) OVER (PARTITION BY item_id ORDER BY sale_date) AS period FROM changes)
SELECT
    item_id AS itemno, min(sale_date) AS valid_from,
    lead(min(sale_date)) OVER (PARTITION BY item_id ORDER BY period) AS valid_to, price, count(*) AS sale_days
FROM periods
GROUP BY item_id, period, price
