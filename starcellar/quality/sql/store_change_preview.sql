WITH
sales AS ${increment},
compared AS (
    SELECT
        store_id,
        count(i.address) > 0 AS incoming,
        count(d.store_key) > 0 AS active,
        concat_ws(
            ',',
            if(bool_or(i.address IS DISTINCT FROM d.address), 'address', NULL),
            if(bool_or(i.city IS DISTINCT FROM d.city), 'city', NULL),
            if(bool_or(i.zipcode IS DISTINCT FROM d.zipcode), 'zipcode', NULL),
            if(bool_or(i.county_number IS DISTINCT FROM d.county_number), 'county_number', NULL),
            if(bool_or(i.county IS DISTINCT FROM d.county), 'county', NULL)
        ) AS differences
    FROM ${incoming_stores} i
    FULL JOIN (SELECT * FROM store_dim WHERE is_active) d USING (store_id)
    GROUP BY ALL
)
SELECT
    store_id,
    CASE
        WHEN NOT active THEN 'new' WHEN NOT incoming THEN 'absent' WHEN differences = '' THEN 'unchanged' ELSE 'changed'
    END AS status,
    if(status = 'changed', differences, '') AS changed_columns,
    changed_columns = 'address,city,zipcode,county_number,county' AS all_changed
FROM compared
