-- Codes before 2025-10-01 UTC numbered first, later new codes after them, each in binary order.
WITH l AS (SELECT stock_code AS item, invoice_date < TIMESTAMPTZ '2025-10-01 00:00:00+00' AS early FROM invoice_lines
           WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
a AS (SELECT DISTINCT item FROM l WHERE early),
b AS (SELECT DISTINCT item FROM l WHERE NOT early OR early IS NULL EXCEPT SELECT item FROM a)
SELECT row_number() OVER (ORDER BY item) AS item_id, item FROM a
UNION ALL
SELECT (SELECT count(*) FROM a) + row_number() OVER (ORDER BY item), item FROM b
