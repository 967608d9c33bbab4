WITH batch AS (SELECT *, 0 AS scope FROM ${parsed_feed} WHERE processed_timestamp > ${high_water_mark})
SELECT * FROM ${cleaned_batch}
