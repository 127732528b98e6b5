-- Staging, audit log and error log side by side per upload.
WITH ids AS (
  SELECT upload_id FROM staged_uploads UNION SELECT upload_id FROM upload_audit UNION SELECT upload_id FROM upload_errors),
s AS (SELECT upload_id, count(*) AS staged_rows, count(DISTINCT src_row) AS staged_distinct_rows
      FROM staged_uploads GROUP BY upload_id),
a AS (SELECT upload_id, count(*) AS audit_runs, count(*) FILTER (WHERE status = 'DONE') AS done_runs
      FROM upload_audit GROUP BY upload_id),
e AS (SELECT upload_id, count(*) AS error_rows, count(DISTINCT src_row) AS rejected_rows
      FROM upload_errors GROUP BY upload_id),
o AS (SELECT upload_id, count(*) AS orphan_error_rows
      FROM (SELECT DISTINCT upload_id, src_row FROM upload_errors) x
      WHERE NOT EXISTS (SELECT 1 FROM staged_uploads t WHERE t.upload_id = x.upload_id AND t.src_row = x.src_row)
      GROUP BY upload_id)
SELECT ids.upload_id,
       CAST(coalesce(staged_rows, 0) AS BIGINT) AS staged_rows,
       CAST(coalesce(staged_distinct_rows, 0) AS BIGINT) AS staged_distinct_rows,
       CAST(coalesce(audit_runs, 0) AS BIGINT) AS audit_runs,
       CAST(coalesce(done_runs, 0) AS BIGINT) AS done_runs,
       CAST(coalesce(error_rows, 0) AS BIGINT) AS error_rows,
       CAST(coalesce(rejected_rows, 0) AS BIGINT) AS rejected_rows,
       CAST(coalesce(orphan_error_rows, 0) AS BIGINT) AS orphan_error_rows
FROM ids LEFT JOIN s USING (upload_id) LEFT JOIN a USING (upload_id)
         LEFT JOIN e USING (upload_id) LEFT JOIN o USING (upload_id)
