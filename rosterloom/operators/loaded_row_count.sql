-- Staged rows, distinct source rows and files per upload.
SELECT upload_id, count(*) AS rows, count(DISTINCT src_row) AS distinct_rows,
       count(DISTINCT src_file) AS files
FROM staged_uploads
GROUP BY upload_id
