-- The store dimension after the enclosing query's "sales". New versions have no key here.
WITH opened AS (
    SELECT DISTINCT i.*
    FROM ${incoming_stores} i
    LEFT JOIN store_dim d ON d.store_id = i.store_id AND d.is_active
    WHERE (i.address, i.city, i.zipcode, i.county_number, i.county)
        IS DISTINCT FROM (d.address, d.city, d.zipcode, d.county_number, d.county)
),
closed AS (SELECT * FROM store_dim WHERE is_active AND store_id IN (SELECT store_id FROM opened))
SELECT * FROM store_dim ANTI JOIN closed USING (store_key)
UNION ALL SELECT * REPLACE (DATE '2024-02-01' AS end_date, false AS is_active) FROM closed
UNION ALL SELECT NULL, *, DATE '2024-02-01', NULL, true FROM opened
