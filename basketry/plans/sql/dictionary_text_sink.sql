-- 'id -> item' lines of the dictionary.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
m AS (SELECT DISTINCT tid, item FROM lines),
dict AS (SELECT row_number() OVER (ORDER BY item) AS item_id, item FROM (SELECT DISTINCT item FROM lines)),
e AS (SELECT tid, item_id FROM m JOIN dict USING (item)),
f1 AS (SELECT item_id FROM e GROUP BY item_id HAVING count(*) >= 400),
ef AS (SELECT e.* FROM e JOIN f1 USING (item_id))
SELECT item_id || ' -> ' || item AS value FROM dict
