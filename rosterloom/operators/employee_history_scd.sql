-- Versioned employee history: a new version when a tracked value changes.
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
f AS (
  SELECT *, CASE WHEN lag(upload_id) OVER w IS NULL THEN 1
                 WHEN name_trim IS DISTINCT FROM lag(name_trim) OVER w
                   OR cnic_key IS DISTINCT FROM lag(cnic_key) OVER w
                   OR dob IS DISTINCT FROM lag(dob) OVER w
                   OR ins_start_date IS DISTINCT FROM lag(ins_start_date) OVER w
                   OR ins_end_date IS DISTINCT FROM lag(ins_end_date) OVER w THEN 1 ELSE 0 END AS s
  FROM rec WINDOW w AS (PARTITION BY client, emp_key ORDER BY upload_id)),
v AS (SELECT *, sum(s) OVER (PARTITION BY client, emp_key ORDER BY upload_id ROWS UNBOUNDED PRECEDING) AS version FROM f),
g AS (SELECT client, emp_key, CAST(version AS INTEGER) AS version, min(upload_id) AS first_upload_id,
             max(upload_id) AS last_upload_id, min(name_trim) AS emp_name, min(cnic_key) AS cnic_key, min(dob) AS dob,
             min(ins_start_date) AS ins_start_date, min(ins_end_date) AS ins_end_date
      FROM v GROUP BY client, emp_key, version)
SELECT *, version = max(version) OVER (PARTITION BY client, emp_key) AS is_current FROM g
