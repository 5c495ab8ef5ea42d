-- Sets of one to four codes on at least 400 invoices.
WITH m AS (SELECT DISTINCT invoice_no AS tid, stock_code AS item FROM invoice_lines
           WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
f AS (SELECT * FROM m WHERE item IN (SELECT item FROM m GROUP BY item HAVING count(*) >= 400)),
s AS (SELECT [item] AS items, tid FROM f
      UNION ALL SELECT [a.item, b.item], a.tid FROM f a JOIN f b ON a.tid = b.tid AND a.item < b.item
      UNION ALL SELECT [a.item, b.item, c.item], a.tid
      FROM f a JOIN f b ON a.tid = b.tid AND a.item < b.item JOIN f c ON b.tid = c.tid AND b.item < c.item
      UNION ALL SELECT [a.item, b.item, c.item, d.item], a.tid
      FROM f a JOIN f b ON a.tid = b.tid AND a.item < b.item JOIN f c ON b.tid = c.tid AND b.item < c.item
               JOIN f d ON c.tid = d.tid AND c.item < d.item)
SELECT items, count(*) AS support FROM s GROUP BY items HAVING count(*) >= 400
