-- Identity numbers one client staged under several employee codes.
WITH k AS (
  SELECT *, split_part(src_file, '/', 2) AS client,
         nullif(upper(regexp_replace(emp_code, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '') AS emp_key,
         CASE WHEN length(regexp_replace(cnic, '[^0-9]', '', 'g')) = 13
               AND regexp_replace(cnic, '[^0-9]', '', 'g')
                   <> repeat(left(regexp_replace(cnic, '[^0-9]', '', 'g'), 1), 13)
              THEN regexp_replace(cnic, '[^0-9]', '', 'g') END AS cnic_key
  FROM staged_uploads),
p AS (SELECT DISTINCT client, cnic_key, emp_key FROM k WHERE emp_key IS NOT NULL AND cnic_key IS NOT NULL)
SELECT client, cnic_key, count(*) AS employees, list_sort(list(emp_key)) AS emp_keys
FROM p GROUP BY client, cnic_key HAVING count(*) >= 2
