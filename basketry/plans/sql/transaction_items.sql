-- Basket lines: invoice number and stock code of every line having both.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL)
SELECT tid, item FROM lines
