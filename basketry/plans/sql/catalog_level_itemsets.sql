-- Sets of up to three groups of catalog products, none sharing a product, on at least 400 invoices.
WITH g AS (SELECT stock_code, 'product:' || stock_code AS i FROM product_catalog
           UNION ALL SELECT stock_code, 'department:' || department FROM product_catalog
           UNION ALL SELECT stock_code, 'base:' || stock_code[:5] FROM product_catalog
                     WHERE stock_code[:5] IN (SELECT stock_code[:5] FROM product_catalog
                                              WHERE regexp_matches(stock_code, '^[0-9]{5}') GROUP BY 1 HAVING count(*) >= 2)),
apart AS (SELECT DISTINCT a.i, b.i AS j FROM g a JOIN g b USING (stock_code)),
m AS (SELECT DISTINCT invoice_no AS tid, i FROM invoice_lines JOIN g USING (stock_code) WHERE invoice_no IS NOT NULL),
f AS (SELECT m.* FROM m JOIN (SELECT i FROM m GROUP BY i HAVING count(*) >= 400) USING (i)),
p AS (SELECT a.i, b.i AS j, count(*) AS n FROM f a JOIN f b ON a.tid = b.tid AND a.i < b.i
      WHERE (a.i, b.i) NOT IN (SELECT (i, j) FROM apart) GROUP BY 1, 2 HAVING n >= 400)
SELECT [i] AS items, count(*) AS support FROM f GROUP BY i
UNION ALL SELECT [i, j], n FROM p
UNION ALL SELECT [a.i, b.i, c.i], count(*) FROM f a JOIN f b ON a.tid = b.tid AND a.i < b.i JOIN f c ON c.tid = b.tid AND b.i < c.i
          JOIN p x ON x.i = a.i AND x.j = b.i JOIN p y ON y.i = b.i AND y.j = c.i JOIN p z ON z.i = a.i AND z.j = c.i
          GROUP BY a.i, b.i, c.i HAVING count(*) >= 400
