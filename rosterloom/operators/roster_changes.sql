-- Joiners, leavers and changed employees against the client's previous upload.
WITH k AS (
  SELECT *, split_part(src_file, '/', 2) AS client,
         nullif(upper(regexp_replace(emp_code, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '') AS emp_key,
         CASE WHEN length(regexp_replace(cnic, '[^0-9]', '', 'g')) = 13
               AND regexp_replace(cnic, '[^0-9]', '', 'g')
                   <> repeat(left(regexp_replace(cnic, '[^0-9]', '', 'g'), 1), 13)
              THEN regexp_replace(cnic, '[^0-9]', '', 'g') END AS cnic_key
  FROM staged_uploads),
rec AS (
  SELECT client, emp_key, upload_id,
         regexp_replace(emp_name, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS name_trim,
         cnic_key, dob, ins_start_date, ins_end_date
  FROM k WHERE emp_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client, emp_key, upload_id ORDER BY src_row DESC) = 1),
ups AS (SELECT DISTINCT split_part(src_file, '/', 2) AS client, upload_id FROM staged_uploads),
p AS (SELECT * FROM (SELECT client, upload_id, lag(upload_id) OVER (PARTITION BY client ORDER BY upload_id) AS prev_upload_id
                     FROM ups) WHERE prev_upload_id IS NOT NULL),
cur AS (SELECT p.upload_id, p.prev_upload_id, r.client, r.emp_key, r.name_trim, r.cnic_key, r.dob, r.ins_start_date, r.ins_end_date
        FROM p JOIN rec r ON r.client = p.client AND r.upload_id = p.upload_id),
prv AS (SELECT p.upload_id, p.prev_upload_id, r.client, r.emp_key, r.name_trim, r.cnic_key, r.dob, r.ins_start_date, r.ins_end_date
        FROM p JOIN rec r ON r.client = p.client AND r.upload_id = p.prev_upload_id)
SELECT coalesce(c.upload_id, v.upload_id) AS upload_id, coalesce(c.prev_upload_id, v.prev_upload_id) AS prev_upload_id,
       coalesce(c.client, v.client) AS client, coalesce(c.emp_key, v.emp_key) AS emp_key,
       CASE WHEN v.emp_key IS NULL THEN 'JOINED' WHEN c.emp_key IS NULL THEN 'LEFT' ELSE 'CHANGED' END AS change
FROM cur c FULL JOIN prv v ON c.upload_id = v.upload_id AND c.client = v.client AND c.emp_key = v.emp_key
WHERE c.emp_key IS NULL OR v.emp_key IS NULL
   OR c.name_trim IS DISTINCT FROM v.name_trim OR c.cnic_key IS DISTINCT FROM v.cnic_key OR c.dob IS DISTINCT FROM v.dob
   OR c.ins_start_date IS DISTINCT FROM v.ins_start_date OR c.ins_end_date IS DISTINCT FROM v.ins_end_date
