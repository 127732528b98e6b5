-- Next upload id: highest staged id plus one, 1 for an empty staging table.
SELECT CAST(coalesce(max(upload_id), 0) + 1 AS BIGINT) AS next_upload_id
FROM staged_uploads
