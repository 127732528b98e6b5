-- Staged rows that fail each of the three example rules, and how many error rows they make.
WITH u AS (SELECT upload_id, arg_min_null(client_code, {'r': src_row, 'n': client_code IS NOT NULL, 'c': coalesce(client_code, '')}) AS uc
           FROM staged_uploads GROUP BY upload_id),
r AS (SELECT s.*, unnest([
        CASE WHEN s.emp_name IS NULL OR s.cnic IS NULL THEN 'MISSING_REQUIRED' END,
        CASE WHEN s.client_code IS DISTINCT FROM u.uc THEN 'CLIENT_MISMATCH' END,
        CASE WHEN s.ins_end_date < s.ins_start_date THEN 'COVER_REVERSED' END]) AS rule
      FROM staged_uploads s JOIN u USING (upload_id))
SELECT upload_id, rule, src_row, emp_code, count(*) AS error_rows
FROM r WHERE rule IS NOT NULL GROUP BY ALL
