-- Identity digit strings carried by ten or more employees.
WITH k AS (
  SELECT *, split_part(src_file, '/', 2) AS client,
         nullif(upper(regexp_replace(emp_code, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '') AS emp_key,
         CASE WHEN length(regexp_replace(cnic, '[^0-9]', '', 'g')) = 13
               AND regexp_replace(cnic, '[^0-9]', '', 'g')
                   <> repeat(left(regexp_replace(cnic, '[^0-9]', '', 'g'), 1), 13)
              THEN regexp_replace(cnic, '[^0-9]', '', 'g') END AS cnic_key
  FROM staged_uploads),
p AS (SELECT DISTINCT client, emp_key, regexp_replace(cnic, '[^0-9]', '', 'g') AS digits FROM k WHERE emp_key IS NOT NULL)
SELECT digits, count(*) AS employees, count(DISTINCT client) AS clients
FROM p WHERE digits IS NOT NULL AND digits <> ''
GROUP BY digits HAVING count(*) >= 10
