-- Pairs of codes on at least 400 invoices.
WITH m AS (SELECT DISTINCT invoice_no AS tid, stock_code AS item FROM invoice_lines
           WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL)
SELECT [a.item, b.item] AS items, count(*) AS support
FROM m a JOIN m b ON a.tid = b.tid AND a.item < b.item GROUP BY 1 HAVING count(*) >= 400
