-- The vendor dimension after the enclosing query's "sales". New versions have no key here.
WITH incoming AS (
    SELECT vendor_id AS vendor_no, last(vendor_name ORDER BY processed_timestamp, file_name, source_row) AS vendor_name
    FROM sales
    GROUP BY vendor_id
),
opened AS (
    SELECT DISTINCT i.*
    FROM incoming i
    LEFT JOIN vendor_dim d ON d.vendor_no = i.vendor_no AND d.is_active
    WHERE i.vendor_name IS DISTINCT FROM d.vendor_name
),
closed AS (SELECT * FROM vendor_dim WHERE is_active AND vendor_no IN (SELECT vendor_no FROM opened))
SELECT * FROM vendor_dim ANTI JOIN closed USING (vendor_key)
UNION ALL SELECT * REPLACE (DATE '2024-02-01' AS end_date, false AS is_active) FROM closed
UNION ALL SELECT NULL, *, DATE '2024-02-01', NULL, true FROM opened
