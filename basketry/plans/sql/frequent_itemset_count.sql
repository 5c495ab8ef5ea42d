-- Number of frequent triples.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
m AS (SELECT DISTINCT tid, item FROM lines),
dict AS (SELECT row_number() OVER (ORDER BY item) AS item_id, item FROM (SELECT DISTINCT item FROM lines)),
e AS (SELECT tid, item_id FROM m JOIN dict USING (item)),
f1 AS (SELECT item_id FROM e GROUP BY item_id HAVING count(*) >= 400),
ef AS (SELECT e.* FROM e JOIN f1 USING (item_id)),
p2 AS (SELECT a.item_id AS i, b.item_id AS j FROM ef a JOIN ef b ON a.tid = b.tid AND a.item_id < b.item_id
       GROUP BY 1, 2 HAVING count(*) >= 400),
t3 AS (SELECT [a.item_id, b.item_id, c.item_id] AS items, a.tid
       FROM ef a JOIN ef b ON a.tid = b.tid AND a.item_id < b.item_id
                 JOIN ef c ON b.tid = c.tid AND b.item_id < c.item_id
                 JOIN p2 ON p2.i = a.item_id AND p2.j = b.item_id),
f3 AS (SELECT items, count(*) AS support, list_sort(list(tid)) AS tids FROM t3 GROUP BY items HAVING count(*) >= 400)
SELECT count(*) AS n FROM f3
