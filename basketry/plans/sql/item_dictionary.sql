-- Distinct items numbered 1..N in binary order.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL)
SELECT row_number() OVER (ORDER BY item) AS item_id, item FROM (SELECT DISTINCT item FROM lines)
