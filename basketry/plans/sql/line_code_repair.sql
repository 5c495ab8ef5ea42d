-- Lines with the catalog product of their code, or else of their description where one product alone has it.
WITH names AS (SELECT lower(regexp_replace(trim(description, ' '), ' +', ' ', 'g')) AS name, min(stock_code) AS code
               FROM product_catalog GROUP BY 1 HAVING count(*) = 1 AND name <> '')
SELECT l.*, coalesce(c.stock_code, n.code) AS catalog_code,
       CASE WHEN c.stock_code IS NOT NULL THEN 'code' ELSE 'description' END AS matched_by
FROM invoice_lines l
LEFT JOIN product_catalog c ON c.stock_code = upper(trim(l.stock_code, ' ')) AND c.stock_code <> ''
LEFT JOIN names n ON n.name = lower(regexp_replace(trim(l.description, ' '), ' +', ' ', 'g'))
WHERE c.stock_code IS NOT NULL OR n.code IS NOT NULL
