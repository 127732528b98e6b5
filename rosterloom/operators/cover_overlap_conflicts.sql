-- Different employees sharing an identity number with overlapping cover.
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
  QUALIFY row_number() OVER (PARTITION BY client, emp_key ORDER BY upload_id DESC, src_row DESC) = 1),
c AS (SELECT * FROM latest WHERE cnic_key IS NOT NULL AND ins_start_date IS NOT NULL AND ins_end_date IS NOT NULL
                             AND ins_start_date <= ins_end_date)
SELECT a.cnic_key, a.client AS client_a, a.emp_key AS emp_a, b.client AS client_b, b.emp_key AS emp_b,
       CAST(least(a.ins_end_date, b.ins_end_date) - greatest(a.ins_start_date, b.ins_start_date) + 1 AS INTEGER) AS overlap_days
FROM c a JOIN c b ON a.cnic_key = b.cnic_key
 AND (a.client < b.client OR (a.client = b.client AND a.emp_key < b.emp_key))
 AND greatest(a.ins_start_date, b.ins_start_date) <= least(a.ins_end_date, b.ins_end_date)
