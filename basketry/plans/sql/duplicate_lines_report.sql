-- Line values occurring at least twice, with their number of copies.
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, count(*) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(*) >= 2
