-- Codes on lines that the catalog lacks.
SELECT l.stock_code, count(*) AS lines, count(DISTINCT l.invoice_no) AS invoices,
       coalesce(bool_or(c2.stock_code IS NOT NULL), false) AS matches_after_cleanup
FROM invoice_lines l
LEFT JOIN product_catalog c ON c.stock_code = l.stock_code
LEFT JOIN product_catalog c2 ON c2.stock_code = upper(trim(l.stock_code, ' '))
WHERE c.stock_code IS NULL
GROUP BY l.stock_code
