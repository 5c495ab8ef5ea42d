-- Each item's distinct invoices, ascending.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL)
SELECT item, list_sort(list(DISTINCT tid)) AS tids FROM lines GROUP BY item
