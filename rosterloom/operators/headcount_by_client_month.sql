-- Uploads, employees and staged rows per client and sending month.
WITH k AS (
  SELECT *, split_part(src_file, '/', 2) AS client,
         nullif(upper(regexp_replace(emp_code, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '') AS emp_key,
         CASE WHEN length(regexp_replace(cnic, '[^0-9]', '', 'g')) = 13
               AND regexp_replace(cnic, '[^0-9]', '', 'g')
                   <> repeat(left(regexp_replace(cnic, '[^0-9]', '', 'g'), 1), 13)
              THEN regexp_replace(cnic, '[^0-9]', '', 'g') END AS cnic_key
  FROM staged_uploads)
SELECT client, split_part(src_file, '/', 3) AS month, count(DISTINCT upload_id) AS uploads,
       count(DISTINCT emp_key) AS employees, count(*) AS rows
FROM k GROUP BY client, split_part(src_file, '/', 3)
