SELECT
    sales_key, invoice_line_no, store, itemno, bottles AS total_bottles_sold,
    count(*) OVER item AS item_lines, median(bottles) OVER item AS median_bottles
FROM ${reported_facts}
WHERE itemno IS NOT NULL AND bottles > 0
WINDOW item AS (PARTITION BY itemno)
QUALIFY item_lines >= 10 AND bottles > 20 * median_bottles
