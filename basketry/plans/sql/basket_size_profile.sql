-- Invoices and lines per number of distinct items.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
t AS (SELECT tid, count(DISTINCT item) AS basket_size, count(*) AS lines FROM lines GROUP BY tid)
SELECT basket_size, count(*) AS invoices, sum(lines)::BIGINT AS lines FROM t GROUP BY basket_size
