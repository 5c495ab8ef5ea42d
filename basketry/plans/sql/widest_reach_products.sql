-- Twenty codes, each on the most invoices that hold none of those before it.
WITH RECURSIVE m AS MATERIALIZED (SELECT DISTINCT invoice_no AS tid, stock_code AS item FROM invoice_lines
                                  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
picks AS (
    SELECT 0::BIGINT AS pick, NULL::VARCHAR AS item, 0::BIGINT AS new_invoices, []::VARCHAR[] AS chosen
    UNION ALL
    (SELECT p.pick + 1, m.item, count(*), list_append(p.chosen, m.item)
     FROM picks p, m
     WHERE p.pick < 20 AND NOT EXISTS (SELECT 1 FROM m x WHERE x.tid = m.tid AND list_contains(p.chosen, x.item))
     GROUP BY p.pick, p.chosen, m.item ORDER BY count(*) DESC, m.item LIMIT 1))
SELECT pick, item, new_invoices,
       sum(new_invoices) OVER (ORDER BY pick) / (SELECT count(DISTINCT tid) FROM m) AS reached_share
FROM picks WHERE pick > 0
