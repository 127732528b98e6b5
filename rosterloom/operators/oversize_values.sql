-- Text over 4,000 characters or numbers of 10^14 or more in data rows.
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
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rep FROM hcell)),
hnames AS (SELECT file_name, sheet_idx, list(name ORDER BY position) AS names FROM hname GROUP BY file_name, sheet_idx),
c AS (SELECT file_name, sheet_idx, src_row, CAST(i - 1 AS INTEGER) AS position, cells[i].kind AS kind, cells[i].value AS value
      FROM (SELECT *, unnest(generate_series(1, len(cells))) AS i FROM sheet_rows WHERE src_row > 1))
SELECT c.file_name, c.sheet_idx, c.src_row, c.position, n.names[c.position + 1] AS header, c.kind,
       CAST(length(c.value) AS INTEGER) AS length
FROM c LEFT JOIN hnames n USING (file_name, sheet_idx)
WHERE (c.kind = 'text' AND length(c.value) > 4000) OR (c.kind = 'number' AND abs(try_cast(c.value AS DOUBLE)) >= 1e14)
