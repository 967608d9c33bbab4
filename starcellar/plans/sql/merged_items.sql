-- The item dimension after the enclosing query's "sales". New versions have no key here.
WITH incoming AS (
    SELECT
        item_id AS itemno, im_desc, category, category_name,
        round_even(n_pack * 100, 0) / 100 AS pack,
        round_even(n_bottle_volume_ml * 100, 0) / 100 AS bottle_volume_ml,
        TRY_CAST(coalesce(round_even(n_state_bottle_cost * 100, 0) / 100, -1) AS DECIMAL(10, 2)) AS cost,
        TRY_CAST(coalesce(round_even(n_state_bottle_retail * 100, 0) / 100, -1) AS DECIMAL(10, 2)) AS retail
    FROM sales
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY processed_timestamp DESC, file_name DESC, source_row DESC
    ) = 1
),
opened AS (
    SELECT DISTINCT i.*
    FROM incoming i
    LEFT JOIN item_dim d ON d.itemno = i.itemno AND d.is_active
    WHERE (i.category, i.category_name, i.pack, i.bottle_volume_ml, i.cost, i.retail) IS DISTINCT FROM
        (d.category, d.category_name, d.pack, d.bottle_volume_ml, d.state_bottle_cost, d.state_bottle_retail)
),
closed AS (SELECT * FROM item_dim WHERE is_active AND itemno IN (SELECT itemno FROM opened))
SELECT * FROM item_dim ANTI JOIN closed USING (item_key)
UNION ALL SELECT * REPLACE (DATE '2024-02-01' AS end_date, false AS is_active) FROM closed
UNION ALL SELECT NULL, *, DATE '2024-02-01', NULL, true FROM opened
