-- Employees whose last row among processed uploads has logged errors.
WITH k AS (
  SELECT *, split_part(src_file, '/', 2) AS client,
         nullif(upper(regexp_replace(emp_code, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '') AS emp_key
  FROM staged_uploads WHERE upload_id IN (SELECT upload_id FROM upload_audit WHERE status = 'DONE')),
latest AS (
  SELECT client, emp_key, upload_id, src_file, src_row FROM k WHERE emp_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client, emp_key ORDER BY upload_id DESC, src_row DESC, src_file) = 1)
SELECT client, emp_key, upload_id, src_file, src_row, list(DISTINCT rule_code ORDER BY rule_code) AS rule_codes
FROM latest JOIN upload_errors USING (upload_id, src_row) GROUP BY ALL
