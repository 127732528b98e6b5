-- One audit row per staged upload under the three example rules.
WITH u AS (SELECT upload_id, arg_min_null(client_code, {'r': src_row, 'n': client_code IS NOT NULL, 'c': coalesce(client_code, '')}) AS uc, min(src_file) AS file_name
           FROM staged_uploads GROUP BY upload_id),
r AS (SELECT s.upload_id, u.uc, u.file_name,
             (s.emp_name IS NULL OR s.cnic IS NULL)
             OR (s.client_code IS DISTINCT FROM u.uc)
             OR coalesce(s.ins_end_date < s.ins_start_date, false) AS bad
      FROM staged_uploads s JOIN u USING (upload_id))
SELECT upload_id, any_value(uc) AS client_code, any_value(file_name) AS file_name, count(*) AS total_rows,
       count(*) - count(*) FILTER (WHERE bad) AS accepted_rows, count(*) FILTER (WHERE bad) AS rejected_rows
FROM r GROUP BY upload_id
