-- Logged files without any decoded sheet row.
WITH f AS (
  SELECT file_name, any_value(inbox) AS inbox, any_value(byte_size) AS byte_size, min(received_ts) AS received_ts
  FROM file_arrivals GROUP BY file_name)
SELECT f.*, CASE WHEN byte_size = 0 THEN 'EMPTY_FILE' ELSE 'UNREADABLE' END AS reason
FROM f
WHERE NOT EXISTS (SELECT 1 FROM sheet_rows s WHERE s.file_name = f.file_name)
