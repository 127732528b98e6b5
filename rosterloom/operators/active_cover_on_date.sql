-- Employees whose latest record has cover in force on 2024-06-30.
WITH k AS (
  SELECT *, split_part(src_file, '/', 2) AS client,
         nullif(upper(regexp_replace(emp_code, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '') AS emp_key,
         CASE WHEN length(regexp_replace(cnic, '[^0-9]', '', 'g')) = 13
               AND regexp_replace(cnic, '[^0-9]', '', 'g')
                   <> repeat(left(regexp_replace(cnic, '[^0-9]', '', 'g'), 1), 13)
              THEN regexp_replace(cnic, '[^0-9]', '', 'g') END AS cnic_key
  FROM staged_uploads),
latest AS (
  SELECT client, emp_key, upload_id, src_row, emp_name, cnic_key, dob, ins_start_date, ins_end_date
  FROM k WHERE emp_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client, emp_key ORDER BY upload_id DESC, src_row DESC) = 1)
SELECT client, emp_key, cnic_key, ins_start_date, ins_end_date
FROM latest
WHERE ins_start_date <= DATE '2024-06-30' AND ins_end_date >= DATE '2024-06-30'
