-- The facts that the enclosing query's "batch" gives in an empty warehouse.
WITH
no_dates AS (FROM date_dim LIMIT 0),
no_stores AS (FROM store_dim LIMIT 0),
no_items AS (FROM item_dim LIMIT 0),
no_vendors AS (FROM vendor_dim LIMIT 0)
SELECT * FROM (
    WITH
    date_dim AS (FROM no_dates), store_dim AS (FROM no_stores), item_dim AS (FROM no_items),
    vendor_dim AS (FROM no_vendors), sales AS ${cleaned_batch}
    SELECT * FROM ${resolved_sales} WHERE reason IS NULL
)
