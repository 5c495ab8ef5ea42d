-- Support and invoices of the requested code sets.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
m AS (SELECT DISTINCT tid, item FROM lines),
req AS (SELECT DISTINCT list_sort(list_distinct(r)) AS items FROM (VALUES
        (['47566K']), (['47566K', 'POST']), (['POST', '47566K', 'POST']), (['47566k']), (['']), (['NO-SUCH-CODE']),
        (['47566K', 'POST', 'NO-SUCH-CODE'])) v(r)),
hit AS (SELECT req.items, m.tid FROM req, unnest(req.items) u(x) JOIN m ON m.item = u.x
        GROUP BY req.items, m.tid HAVING count(*) = len(req.items))
SELECT req.items, count(hit.tid) AS support, coalesce(list_sort(list(hit.tid) FILTER (WHERE hit.tid IS NOT NULL)), []::VARCHAR[]) AS tids
FROM req LEFT JOIN hit USING (items) GROUP BY req.items
