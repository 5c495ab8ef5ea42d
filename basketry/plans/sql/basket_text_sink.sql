-- '(tid,[ids])' lines of the occurrence baskets.
WITH lines AS (SELECT invoice_no AS tid, stock_code AS item FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
occ AS (SELECT row_number() OVER (ORDER BY tid, item) AS occurrence_id, tid FROM lines)
SELECT '(' || tid || ',[' || array_to_string(list_sort(list(occurrence_id)), ', ') || '])' AS value FROM occ GROUP BY tid
