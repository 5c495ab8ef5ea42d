-- Frequent three-code sets with their dictionary ids.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
m AS (SELECT DISTINCT tid, item FROM lines),
dict AS (SELECT row_number() OVER (ORDER BY item) AS item_id, item FROM (SELECT DISTINCT item FROM lines)),
f1 AS (SELECT item FROM m GROUP BY item HAVING count(*) >= 400),
mf AS (SELECT m.* FROM m JOIN f1 USING (item)),
t3 AS (SELECT [a.item, b.item, c.item] AS items, count(*) AS support
       FROM mf a JOIN mf b ON a.tid = b.tid AND a.item < b.item
                 JOIN mf c ON b.tid = c.tid AND b.item < c.item GROUP BY 1 HAVING count(*) >= 400)
SELECT u.items, list(dict.item_id ORDER BY u.pos) AS item_ids, u.support
FROM (SELECT items, support, unnest(items) AS x, unnest(range(1, 4)) AS pos FROM t3) u
JOIN dict ON dict.item = u.x GROUP BY u.items, u.support
