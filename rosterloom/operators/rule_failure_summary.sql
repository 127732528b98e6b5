-- Rejected rows and uploads per client and error code.
WITH c AS (SELECT upload_id, split_part(min(src_file), '/', 2) AS client FROM staged_uploads GROUP BY upload_id),
     e AS (SELECT DISTINCT upload_id, src_row, rule_code FROM upload_errors)
SELECT c.client, e.rule_code, count(*) AS failed_rows, count(DISTINCT e.upload_id) AS uploads
FROM e LEFT JOIN c USING (upload_id)
GROUP BY c.client, e.rule_code
