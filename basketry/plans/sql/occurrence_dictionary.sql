-- One id per basket line in (tid, item) order.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL)
SELECT row_number() OVER (ORDER BY tid, item) AS occurrence_id, item FROM lines
