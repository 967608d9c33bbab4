WITH batch AS (SELECT *, 0 AS scope FROM ${parsed_feed} WHERE processed_timestamp > ${high_water_mark})
SELECT
    source_row,
    if(source_row IN (SELECT source_row FROM ${measured_batch}), 'incomplete', 'duplicate') AS reason,
    coalesce(array_to_string(list_where(
        [
            'invoice_line_no', 'date', 'store', 'name', 'vendor_no', 'vendor_name', 'itemno', 'im_desc', 'pack',
            'bottle_volume_ml', 'state_bottle_cost', 'state_bottle_retail', 'sale_bottles', 'sale_dollars',
            'sale_liters', 'sale_gallons'
        ],
        list_transform([
            invoice_line_no, date, store, name, vendor_no, vendor_name, itemno, im_desc, pack,
            bottle_volume_ml, state_bottle_cost, state_bottle_retail, sale_bottles, sale_dollars,
            sale_liters, sale_gallons
        ], lambda text: text IS NULL)
    ), ','), '') AS missing_columns,
    file_name, invoice_line_no, store, sale_dollars
FROM batch
ANTI JOIN ${cleaned_batch} cleaned USING (source_row)
