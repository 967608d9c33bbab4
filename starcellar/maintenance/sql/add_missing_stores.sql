-- The generated key is null here.
WITH
sales AS ${parsed_feed},
missing AS (
    SELECT store AS store_id, count(*) AS rekeyed_facts
    FROM sales_fact
    WHERE store <> -1 AND store NOT IN (SELECT store_id FROM store_dim)
    GROUP BY store
)
SELECT
    store_id, NULL::BIGINT AS store_key,
    coalesce(address, 'Unknown') AS address, coalesce(city, 'Unknown') AS city, coalesce(zipcode, 'Unknown') AS zipcode,
    coalesce(county_number, 'Unknown') AS county_number, coalesce(county, 'Unknown') AS county,
    DATE '2024-02-01' AS start_date, NULL::DATE AS end_date, true AS is_active, rekeyed_facts
FROM missing
LEFT JOIN ${incoming_stores} USING (store_id)
