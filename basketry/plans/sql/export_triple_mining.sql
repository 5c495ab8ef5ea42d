-- Frequent triples of item ids in the export files, with support and invoices.
WITH f AS (SELECT DISTINCT file_name, line_no, line FROM export_files),
d AS (SELECT file_name, line_no, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
      FROM f WHERE line_no > 1),
lines AS (SELECT split_part(line, ',', 1) AS tid, split_part(line, ',', 2) AS item FROM d WHERE line <> ''),
m AS (SELECT DISTINCT tid, item FROM lines),
dict AS (SELECT row_number() OVER (ORDER BY item) AS item_id, item FROM (SELECT DISTINCT item FROM lines)),
e AS (SELECT tid, item_id FROM m JOIN dict USING (item)),
f1 AS (SELECT item_id FROM e GROUP BY item_id HAVING count(*) >= 400),
ef AS (SELECT e.* FROM e JOIN f1 USING (item_id)),
t3 AS (SELECT [a.item_id, b.item_id, c.item_id] AS items, a.tid
       FROM ef a JOIN ef b ON a.tid = b.tid AND a.item_id < b.item_id
                 JOIN ef c ON b.tid = c.tid AND b.item_id < c.item_id)
SELECT items, count(*) AS support, list_sort(list(tid)) AS tids FROM t3 GROUP BY items HAVING count(*) >= 400
