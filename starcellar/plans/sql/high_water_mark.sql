SELECT coalesce(max(processed_timestamp), TIMESTAMP '1900-01-01') FROM sales_fact
