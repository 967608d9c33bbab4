SELECT store_id, address, city, zipcode, county_number, county
FROM sales
WHERE store_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY processed_timestamp DESC, file_name DESC, source_row DESC) = 1
