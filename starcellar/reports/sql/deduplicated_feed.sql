WITH batch AS (SELECT *, 0 AS scope FROM ${parsed_feed})
SELECT * EXCLUDE (n_store) FROM ${measured_batch}
