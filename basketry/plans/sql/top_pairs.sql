-- The 20 pairs of codes on the most invoices, ties by first then second code.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
m AS (SELECT DISTINCT tid, item FROM lines),
p AS (SELECT [a.item, b.item] AS items, count(*) AS support FROM m a JOIN m b ON a.tid = b.tid AND a.item < b.item GROUP BY 1)
SELECT row_number() OVER (ORDER BY support DESC, items[1], items[2]) AS rank, items, support
FROM p ORDER BY support DESC, items[1], items[2] LIMIT 20
