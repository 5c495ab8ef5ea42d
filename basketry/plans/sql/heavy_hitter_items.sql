-- The 20 codes on the most lines.
SELECT stock_code AS item, count(*)::DOUBLE AS est_lines FROM invoice_lines WHERE stock_code IS NOT NULL
GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 20
