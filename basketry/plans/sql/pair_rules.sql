-- Both rules of every pair of codes on at least 400 invoices, with confidence and lift.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
m AS (SELECT DISTINCT tid, item FROM lines),
n AS (SELECT count(DISTINCT tid) AS n FROM m),
s1 AS (SELECT item, count(*) AS support FROM m GROUP BY item),
p AS (SELECT a.item AS x, b.item AS y, count(*) AS support FROM m a JOIN m b ON a.tid = b.tid AND a.item < b.item
      GROUP BY 1, 2 HAVING count(*) >= 400),
r AS (SELECT x AS antecedent, y AS consequent, support FROM p UNION ALL SELECT y, x, support FROM p)
SELECT antecedent, consequent, r.support, r.support / sa.support AS confidence,
       r.support * n.n / (sa.support * sc.support) AS lift
FROM r JOIN s1 sa ON sa.item = antecedent JOIN s1 sc ON sc.item = consequent, n
