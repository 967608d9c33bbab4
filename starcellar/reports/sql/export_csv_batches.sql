WITH chunked AS (
    SELECT
        source_row,
        row_number() OVER (ORDER BY processed_timestamp, file_name, source_row) AS row_no,
        (row_no - 1) // least(100000, (count(*) OVER () + 13) // 14) + 1 AS chunk,
        if(chunk <= 10, 'total_sale', 'chunk_' || chunk) AS export_name
    FROM staging_sales
)
SELECT source_row, export_name, row_number() OVER (PARTITION BY export_name ORDER BY row_no) AS row_in_export
FROM chunked
