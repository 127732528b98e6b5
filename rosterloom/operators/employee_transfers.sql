-- Identity numbers seen at one client and later at another.
WITH k AS (
  SELECT *, split_part(src_file, '/', 2) AS client,
         nullif(upper(regexp_replace(emp_code, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')), '') AS emp_key,
         CASE WHEN length(regexp_replace(cnic, '[^0-9]', '', 'g')) = 13
               AND regexp_replace(cnic, '[^0-9]', '', 'g')
                   <> repeat(left(regexp_replace(cnic, '[^0-9]', '', 'g'), 1), 13)
              THEN regexp_replace(cnic, '[^0-9]', '', 'g') END AS cnic_key
  FROM staged_uploads),
s AS (SELECT cnic_key, client, min(upload_id) AS f, max(upload_id) AS l FROM k WHERE cnic_key IS NOT NULL GROUP BY cnic_key, client)
SELECT a.cnic_key, a.client AS from_client, b.client AS to_client, a.l AS last_from_upload, b.f AS first_to_upload
FROM s a JOIN s b ON a.cnic_key = b.cnic_key AND a.client <> b.client AND a.l < b.f
