-- Frequent three-code sets with their number of invoices before and after the lines of customer 11001 are erased.
WITH m AS (SELECT invoice_no AS tid, stock_code AS item, bool_or(customer_id IS DISTINCT FROM 11001) AS stays FROM invoice_lines
           WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL),
f AS (SELECT * FROM m WHERE item IN (SELECT item FROM m GROUP BY item HAVING count(*) >= 400)),
t AS (SELECT [a.item, b.item, c.item] AS items, count(*) AS support_before,
             count(*) FILTER (a.stays AND b.stays AND c.stays) AS support_after
      FROM f a JOIN f b ON a.tid = b.tid AND a.item < b.item JOIN f c ON b.tid = c.tid AND b.item < c.item GROUP BY 1)
SELECT items, support_before, support_after, support_after >= 400 AS still_frequent FROM t WHERE support_before >= 400
