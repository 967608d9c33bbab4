SELECT
    source_row, invoice_line_no, store, file_name, sale_bottles, sale_dollars, copies, copy_no,
    copy_no > 1 AS is_repeat
FROM ${numbered_copies}
WHERE copies > 1
