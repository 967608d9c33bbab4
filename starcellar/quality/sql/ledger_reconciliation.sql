SELECT
    file_name,
    count(staged_on) AS staged_rows,
    count(DISTINCT staged_on) AS staging_days,
    count(*) - count(staged_on) AS ledger_entries,
    CASE
        WHEN ledger_entries = 0 THEN 'unrecorded'
        WHEN staging_days > 1 THEN 'staged_twice'
        WHEN ledger_entries > 1 THEN 'recorded_twice'
        WHEN staged_rows = 0 THEN 'no_rows'
        ELSE 'ok'
    END AS status
FROM (
    SELECT file_name, processed_timestamp::DATE AS staged_on FROM staging_sales
    UNION ALL SELECT file_name, NULL FROM processed_files
)
GROUP BY file_name
