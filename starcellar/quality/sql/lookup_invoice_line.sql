SELECT
    source_row, store IS NOT DISTINCT FROM '7000' AS at_store, copy_no, file_name, invoice_line_no, date, store, itemno,
    sale_bottles, sale_dollars
FROM ${numbered_copies}
WHERE invoice_line_no = 'INV-20300000001'
