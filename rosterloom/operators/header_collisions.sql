-- Header names that two or more positions of one sheet collapse to.
WITH hcell AS (
  SELECT file_name, sheet_idx, CAST(i - 1 AS INTEGER) AS position,
         CASE WHEN cells[i].kind = 'blank' THEN NULL ELSE cells[i].value END AS raw
  FROM (SELECT file_name, sheet_idx, cells, unnest(generate_series(1, len(cells))) AS i
        FROM sheet_rows WHERE src_row = 1)),
hname AS (
  SELECT *, CASE WHEN raw IS NULL THEN 'UNNAMED: ' || position
                 ELSE upper(regexp_replace(raw || CASE WHEN rep > 0 THEN '.' || rep ELSE '' END,
                                           '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')) END AS name
  FROM (SELECT *, count(raw) OVER (PARTITION BY file_name, sheet_idx, raw ORDER BY position
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rep FROM hcell))
SELECT file_name, sheet_idx, name, list_sort(list(position)) AS positions FROM hname GROUP BY file_name, sheet_idx, name HAVING count(*) >= 2
