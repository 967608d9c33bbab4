-- One row per staged row and feed column.
SELECT source_row, column_name, raw_value
FROM staging_sales
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_row, file_name, processed_timestamp))))
