-- Storage type of every import table column, inferred from all its values.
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
isheets AS (
  SELECT file_name, sheet_idx,
         CASE WHEN sheet_idx = 0 THEN 'ETL_IMPORT_FILE_DATA' ELSE 'ETL_IMPORT_FILE_DATA_' || sheet_idx END AS table_name
  FROM (SELECT DISTINCT file_name, sheet_idx FROM sheet_rows WHERE file_name LIKE 'import/%')),
lastrow AS (
  SELECT file_name, sheet_idx, max(src_row) AS last_row FROM sheet_rows
  WHERE file_name LIKE 'import/%' AND src_row > 1 AND len(list_filter(cells, lambda x: x.kind <> 'blank')) > 0
  GROUP BY file_name, sheet_idx),
inames AS (SELECT file_name, sheet_idx, list(name ORDER BY position) AS names FROM hname
           WHERE file_name LIKE 'import/%' GROUP BY file_name, sheet_idx),
cols AS (
  SELECT table_name, column_name,
         CAST(row_number() OVER (PARTITION BY table_name ORDER BY first.f, first.p, column_name) - 1 AS INTEGER) AS position
  FROM (SELECT t.table_name, h.name AS column_name, min({'f': h.file_name, 'p': h.position}) AS first
        FROM hname h JOIN isheets t USING (file_name, sheet_idx) GROUP BY t.table_name, h.name)),
icells AS (
  SELECT t.table_name, s.file_name, s.sheet_idx, s.src_row, n.names[s.i] AS column_name,
         s.cells[s.i].kind AS kind, s.cells[s.i].value AS value,
         s.cells[s.i].kind NOT IN ('blank', 'error')
           AND NOT (s.cells[s.i].kind = 'text' AND (s.cells[s.i].value IS NULL OR s.cells[s.i].value IN
                    ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>'))) AS counted
  FROM (SELECT *, unnest(generate_series(1, len(cells))) AS i FROM sheet_rows WHERE file_name LIKE 'import/%' AND src_row > 1) s
  JOIN lastrow l USING (file_name, sheet_idx) JOIN inames n USING (file_name, sheet_idx) JOIN isheets t USING (file_name, sheet_idx)
  WHERE s.src_row <= l.last_row AND s.i <= len(n.names)),
agg AS (
  SELECT table_name, column_name, count(*) FILTER (WHERE counted) AS n,
         count(*) FILTER (WHERE counted AND kind = 'number' AND try_cast(value AS DOUBLE) = floor(try_cast(value AS DOUBLE))) AS n_whole,
         count(*) FILTER (WHERE counted AND kind = 'number') AS n_num,
         count(*) FILTER (WHERE counted AND kind = 'date') AS n_date
  FROM icells GROUP BY table_name, column_name),
types AS (
  SELECT c.table_name, c.column_name, c.position,
         CASE WHEN coalesce(n, 0) = 0 THEN 'decimal(18,4)' WHEN n_whole = n THEN 'bigint' WHEN n_num = n THEN 'decimal(18,4)'
              WHEN n_date = n THEN 'timestamp_ntz' ELSE 'string' END AS column_type
  FROM cols c LEFT JOIN agg USING (table_name, column_name)),
stored AS (
  SELECT i.table_name, i.file_name, i.sheet_idx, i.src_row, i.column_name, t.column_type, i.counted,
         round(try_cast(i.value AS DECIMAL(38, 18)), 4) AS dec,
         CASE WHEN i.kind = 'bool' THEN lower(i.value) ELSE i.value END AS txt,
         i.value
  FROM icells i JOIN types t USING (table_name, column_name)),
mapped AS (
  SELECT table_name, file_name, sheet_idx, src_row, column_name,
         CASE WHEN NOT counted THEN NULL
              WHEN column_type = 'bigint' THEN CAST(try_cast(value AS DECIMAL(38, 0)) AS VARCHAR)
              WHEN column_type = 'decimal(18,4)' THEN CASE WHEN dec IS NOT NULL AND abs(dec) < 1e14
                                                           THEN CAST(CAST(dec AS DECIMAL(18, 4)) AS VARCHAR) END
              WHEN column_type = 'timestamp_ntz' THEN replace(substr(value, 1, 19), 'T', ' ')
              ELSE CASE WHEN length(txt) <= 4000 THEN txt END END AS stored,
         CASE WHEN NOT counted THEN true
              WHEN column_type = 'decimal(18,4)' THEN coalesce(dec IS NOT NULL AND abs(dec) < 1e14, false)
              WHEN column_type = 'string' THEN length(txt) <= 4000
              ELSE true END AS fits
  FROM stored)
SELECT table_name, column_name, position, column_type FROM types
