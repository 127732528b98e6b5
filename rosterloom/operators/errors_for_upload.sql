-- Error rows of the upload with the most error rows (smallest id on ties).
WITH c AS (SELECT upload_id, count(*) AS n FROM upload_errors GROUP BY upload_id),
     top AS (SELECT upload_id FROM c ORDER BY n DESC, upload_id LIMIT 1)
SELECT e.* FROM upload_errors e JOIN top USING (upload_id)
