WITH
names AS (
    SELECT
        vendor_id, processed_timestamp::DATE AS start_date,
        last(vendor_name ORDER BY processed_timestamp, file_name, source_row) AS vendor_name
    FROM ${parsed_feed}
    WHERE vendor_no IS NOT NULL AND vendor_name IS NOT NULL
    GROUP BY 1, 2
),
changes AS (
    SELECT * FROM names
    QUALIFY vendor_name IS DISTINCT FROM lag(vendor_name) OVER (PARTITION BY vendor_id ORDER BY start_date)
)
SELECT
    vendor_id AS vendor_no, start_date, vendor_name,
    lead(start_date) OVER (PARTITION BY vendor_id ORDER BY start_date) AS end_date, end_date IS NULL AS is_active
FROM changes
