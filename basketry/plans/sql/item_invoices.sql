-- The inverted index: one row per distinct pair of product and invoice.
SELECT DISTINCT stock_code AS item, invoice_no AS tid
FROM invoice_lines
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
