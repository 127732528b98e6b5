-- The last load of each file, without repeated rows.
SELECT DISTINCT s.* FROM staged_uploads s
WHERE NOT EXISTS (SELECT 1 FROM staged_uploads o WHERE o.src_file = s.src_file AND o.upload_id > s.upload_id)
