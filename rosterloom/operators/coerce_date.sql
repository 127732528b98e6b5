-- Every date cell of the roster sheets, coerced, with the form recognised.
WITH hcell AS (
  SELECT file_name, sheet_idx, CAST(i - 1 AS INTEGER) AS position,
         CASE WHEN cells[i].kind = 'blank' THEN NULL ELSE cells[i].value END AS raw
  FROM (SELECT file_name, sheet_idx, cells, unnest(generate_series(1, len(cells))) AS i
        FROM sheet_rows WHERE src_row = 1 AND file_name LIKE 'insurance/%' AND sheet_name = 'EMPLOYEES')),
hname AS (
  SELECT *, CASE WHEN raw IS NULL THEN 'UNNAMED: ' || position
                 ELSE upper(regexp_replace(raw || CASE WHEN rep > 0 THEN '.' || rep ELSE '' END,
                                           '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')) END AS name
  FROM (SELECT *, count(raw) OVER (PARTITION BY file_name, sheet_idx, raw ORDER BY position
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rep FROM hcell)),
emp_sheet AS (
  SELECT file_name, min(sheet_idx) AS sheet_idx FROM sheet_rows
  WHERE file_name LIKE 'insurance/%' AND sheet_name = 'EMPLOYEES' GROUP BY file_name),
hnames AS (SELECT file_name, sheet_idx, list(name ORDER BY position) AS names FROM hname GROUP BY file_name, sheet_idx),
lastrow AS (
  SELECT file_name, sheet_idx, max(src_row) AS last_row FROM sheet_rows
  WHERE file_name LIKE 'insurance/%' AND sheet_name = 'EMPLOYEES' AND src_row > 1
    AND len(list_filter(cells, lambda c: c.kind <> 'blank')) > 0
  GROUP BY file_name, sheet_idx),
es AS (
  SELECT e.file_name, e.sheet_idx, coalesce(n.names, []) AS names, l.last_row
  FROM emp_sheet e LEFT JOIN hnames n USING (file_name, sheet_idx) LEFT JOIN lastrow l USING (file_name, sheet_idx)),
drows AS (
  SELECT s.file_name, s.src_row, s.cells, es.names
  FROM sheet_rows s JOIN es ON s.file_name = es.file_name AND s.sheet_idx = es.sheet_idx
  WHERE s.src_row > 1 AND s.src_row <= es.last_row),
dcell AS (
  SELECT file_name, src_row, CAST(i - 1 AS INTEGER) AS position, names[i] AS header,
         cells[i].kind AS kind, cells[i].value AS value,
         regexp_replace(cells[i].value, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS t
  FROM (SELECT *, unnest(generate_series(1, len(names))) AS i FROM drows)
  WHERE i <= len(cells)
    AND names[i] IN ('DATE_OF_BIRTH', 'DOB', 'JOIN_DATE', 'INSURANCE_START_DATE', 'INS_START_DATE',
                     'INSURANCE_END_DATE', 'INS_END_DATE')),
dparts AS (
  SELECT *,
    try(make_date(CAST(nullif(regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]\d{2}:\d{2}:\d{2})?$', 1), '') AS INTEGER),
                  CAST(nullif(regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]\d{2}:\d{2}:\d{2})?$', 2), '') AS INTEGER),
                  CAST(nullif(regexp_extract(t, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]\d{2}:\d{2}:\d{2})?$', 3), '') AS INTEGER))) AS d_iso,
    try(make_date(CAST(nullif(regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), '') AS INTEGER),
                  CAST(nullif(regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), '') AS INTEGER),
                  CAST(nullif(regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), '') AS INTEGER))) AS d_mf,
    try(make_date(CAST(nullif(regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3), '') AS INTEGER),
                  CAST(nullif(regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), '') AS INTEGER),
                  CAST(nullif(regexp_extract(t, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), '') AS INTEGER))) AS d_df,
    try(make_date(CAST(nullif(regexp_extract(t, '^(\d{1,2})-([A-Za-z]{3})-(\d{4})$', 3), '') AS INTEGER),
                  list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                lower(regexp_extract(t, '^(\d{1,2})-([A-Za-z]{3})-(\d{4})$', 2))),
                  CAST(nullif(regexp_extract(t, '^(\d{1,2})-([A-Za-z]{3})-(\d{4})$', 1), '') AS INTEGER))) AS d_mn,
    floor(try_cast(value AS DOUBLE)) AS serial_days
  FROM dcell),
dres AS (
  SELECT file_name, src_row, position, header, kind, value,
    CASE WHEN kind IN ('blank', 'error') THEN 'missing'
         WHEN kind = 'date' THEN CASE WHEN try_cast(substr(value, 1, 10) AS DATE) IS NULL THEN 'invalid' ELSE 'date' END
         WHEN kind = 'number' THEN CASE WHEN serial_days = 0 AND try_cast(value AS DOUBLE) = 0 THEN 'missing'
                                        WHEN serial_days BETWEEN -693593 AND 2958465 THEN 'serial' ELSE 'invalid' END
         WHEN value IS NULL OR value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '<NA>') THEN 'missing'
         WHEN d_iso IS NOT NULL THEN 'iso'
         WHEN d_mf IS NOT NULL THEN 'month_first'
         WHEN d_df IS NOT NULL THEN 'day_first'
         WHEN d_mn IS NOT NULL THEN 'month_name'
         ELSE 'invalid' END AS form,
    d_iso, d_mf, d_df, d_mn, serial_days
  FROM dparts),
dcoerced AS (
  SELECT file_name, src_row, position, header, kind, value,
    CASE form WHEN 'date' THEN try_cast(substr(value, 1, 10) AS DATE)
              WHEN 'serial' THEN DATE '1899-12-30' + CAST(serial_days AS INTEGER)
              WHEN 'iso' THEN d_iso WHEN 'month_first' THEN d_mf WHEN 'day_first' THEN d_df
              WHEN 'month_name' THEN d_mn END AS parsed,
    form
  FROM dres)
SELECT file_name, src_row, position, header, kind, value, CAST(parsed AS DATE) AS parsed, form FROM dcoerced
