-- Every fact with its sale date, its invoice and the attributes of its versions.
SELECT
    f.*, d.date AS sale_date, left(invoice_line_no, -3) AS invoice,
    s.address, s.city, s.zipcode, s.county, i.itemno, i.im_desc, i.category_name, i.bottle_volume_ml,
    v.vendor_no, v.vendor_name
FROM sales_fact f
LEFT JOIN (SELECT DISTINCT date_key, date FROM date_dim) d USING (date_key)
LEFT JOIN store_dim s USING (store_key)
LEFT JOIN item_dim i USING (item_key)
LEFT JOIN vendor_dim v USING (vendor_key)
