-- Sets of 1..3 codes per country on at least 400 invoices.
WITH src AS (SELECT country AS seg, invoice_no AS tid, stock_code AS item FROM invoice_lines WHERE country IS NOT NULL),
m AS (SELECT DISTINCT seg, tid, item FROM src WHERE tid IS NOT NULL AND item IS NOT NULL),
s1 AS (SELECT seg, item, count(*) AS support FROM m GROUP BY ALL HAVING count(*) >= 400),
mf AS (SELECT m.* FROM m JOIN s1 USING (seg, item)),
s2 AS (SELECT a.seg, a.item AS i, b.item AS j, count(*) AS support
       FROM mf a JOIN mf b ON a.seg = b.seg AND a.tid = b.tid AND a.item < b.item GROUP BY ALL HAVING count(*) >= 400),
s3 AS (SELECT a.seg, [a.item, b.item, c.item] AS items, count(*) AS support
       FROM mf a JOIN mf b ON a.seg = b.seg AND a.tid = b.tid AND a.item < b.item
                 JOIN mf c ON b.seg = c.seg AND b.tid = c.tid AND b.item < c.item
                 JOIN s2 ON s2.seg = a.seg AND s2.i = a.item AND s2.j = b.item
       GROUP BY ALL HAVING count(*) >= 400),
sets AS (SELECT seg, [item] AS items, support FROM s1
         UNION ALL SELECT seg, [i, j], support FROM s2
         UNION ALL SELECT seg, items, support FROM s3)
SELECT seg AS country, items, support FROM sets
