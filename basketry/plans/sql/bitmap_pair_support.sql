-- Every two codes that are on at least 400 invoices each, with the number of invoices that hold both.
WITH m AS (SELECT DISTINCT invoice_no AS tid, stock_code AS item FROM invoice_lines
           WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
f AS (SELECT item FROM m GROUP BY item HAVING count(*) >= 400),
p AS (SELECT a.item AS i, b.item AS j, count(*) AS support
      FROM (SELECT * FROM m JOIN f USING (item)) a JOIN (SELECT * FROM m JOIN f USING (item)) b
      ON a.tid = b.tid AND a.item < b.item GROUP BY ALL)
SELECT [a.item, b.item] AS items, coalesce(p.support, 0) AS support
FROM f a JOIN f b ON a.item < b.item LEFT JOIN p ON p.i = a.item AND p.j = b.item
