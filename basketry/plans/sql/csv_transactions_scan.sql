-- First two comma-split fields of every non-empty data line of the export files.
WITH f AS (SELECT DISTINCT file_name, line_no, line FROM export_files),
d AS (SELECT file_name, line_no, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
      FROM f WHERE line_no > 1),
lines AS (SELECT split_part(line, ',', 1) AS tid, split_part(line, ',', 2) AS item FROM d WHERE line <> '')
SELECT tid, item FROM lines
