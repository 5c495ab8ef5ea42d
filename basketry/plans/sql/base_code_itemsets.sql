-- Sets of 1..3 base codes on at least 400 invoices.
WITH src AS (SELECT invoice_no AS tid, CASE WHEN regexp_matches(upper(trim(stock_code, ' ')), '^[0-9]{5}') THEN substr(upper(trim(stock_code, ' ')), 1, 5) ELSE upper(trim(stock_code, ' ')) END AS item FROM invoice_lines WHERE stock_code IS NOT NULL),
m AS (SELECT DISTINCT tid, item FROM src WHERE tid IS NOT NULL AND item IS NOT NULL),
s1 AS (SELECT item, count(*) AS support FROM m GROUP BY ALL HAVING count(*) >= 400),
mf AS (SELECT m.* FROM m JOIN s1 USING (item)),
s2 AS (SELECT a.item AS i, b.item AS j, count(*) AS support
       FROM mf a JOIN mf b ON a.tid = b.tid AND a.item < b.item GROUP BY ALL HAVING count(*) >= 400),
s3 AS (SELECT [a.item, b.item, c.item] AS items, count(*) AS support
       FROM mf a JOIN mf b ON a.tid = b.tid AND a.item < b.item
                 JOIN mf c ON b.tid = c.tid AND b.item < c.item
                 JOIN s2 ON s2.i = a.item AND s2.j = b.item
       GROUP BY ALL HAVING count(*) >= 400),
sets AS (SELECT [item] AS items, support FROM s1
         UNION ALL SELECT [i, j], support FROM s2
         UNION ALL SELECT items, support FROM s3)
SELECT items, support FROM sets
