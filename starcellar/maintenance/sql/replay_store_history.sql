WITH
batch AS (SELECT *, processed_timestamp::DATE AS scope FROM ${parsed_feed}),
states AS (
    SELECT
        store_id,
        scope AS start_date,
        last(
            struct_pack(address, city, zipcode, county_number, county)
            ORDER BY processed_timestamp, file_name, source_row
        ) AS state
    FROM ${cleaned_batch}
    WHERE store_id IS NOT NULL
    GROUP BY store_id, scope
),
changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY store_id ORDER BY start_date)
)
SELECT
    store_id, start_date, state.*,
    lead(start_date) OVER (PARTITION BY store_id ORDER BY start_date) AS end_date, end_date IS NULL AS is_active
FROM changes
