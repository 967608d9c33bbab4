WITH
lines AS ${csv_fields},
findings AS (
    SELECT
        f.file_name,
        coalesce(array_to_string(list_filter(
            ['invoice_line_no', 'store', 'date', 'itemno', 'vendor_no'],
            lambda name: list_contains(h.fields, name) IS NOT TRUE
        ), ','), '') AS missing_required,
        coalesce(len(h.fields), 0) AS header_fields,
        count(r.fields) AS records,
        count(*) FILTER (len(r.fields) < len(h.fields)) AS short_records,
        count(*) FILTER (len(r.fields) > len(h.fields)) AS long_records
    FROM landing_files f
    LEFT JOIN lines h ON h.file_name = f.file_name AND h.row_in_file = 0
    LEFT JOIN lines r ON r.file_name = f.file_name AND r.row_in_file > 0
    WHERE ends_with(f.file_name, '.csv')
    GROUP BY ALL
)
SELECT
    file_name,
    CASE
        WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
        WHEN file_name IN (SELECT file_name FROM processed_files) THEN 'processed'
        ELSE 'new'
    END AS status,
    findings.* EXCLUDE (file_name)
FROM landing_files
LEFT JOIN findings USING (file_name)
