-- Distinct invoices and latest UTC day of every code.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL)
SELECT stock_code AS item, count(DISTINCT invoice_no) AS support, max(timezone('UTC', invoice_date)::DATE) AS last_day
FROM invoice_lines WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL GROUP BY 1
