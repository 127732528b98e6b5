-- Files staged under two or more upload ids.
SELECT src_file, count(DISTINCT upload_id) AS loads, min(upload_id) AS first_upload_id, max(upload_id) AS last_upload_id
FROM staged_uploads
GROUP BY src_file
HAVING count(DISTINCT upload_id) >= 2
