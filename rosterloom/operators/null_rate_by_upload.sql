-- Null counts per upload and staging column.
SELECT upload_id, column_name, CAST(null_rows AS BIGINT) AS null_rows, total_rows
FROM (
  SELECT upload_id, count(*) AS total_rows,
         count(*) FILTER (WHERE client_code IS NULL) AS client_code,
         count(*) FILTER (WHERE emp_code IS NULL) AS emp_code,
         count(*) FILTER (WHERE emp_name IS NULL) AS emp_name,
         count(*) FILTER (WHERE cnic IS NULL) AS cnic,
         count(*) FILTER (WHERE passport_no IS NULL) AS passport_no,
         count(*) FILTER (WHERE dob IS NULL) AS dob,
         count(*) FILTER (WHERE gender IS NULL) AS gender,
         count(*) FILTER (WHERE mobile_no IS NULL) AS mobile_no,
         count(*) FILTER (WHERE email IS NULL) AS email,
         count(*) FILTER (WHERE join_date IS NULL) AS join_date,
         count(*) FILTER (WHERE ins_start_date IS NULL) AS ins_start_date,
         count(*) FILTER (WHERE ins_end_date IS NULL) AS ins_end_date
  FROM staged_uploads GROUP BY upload_id
) UNPIVOT (null_rows FOR column_name IN (client_code, emp_code, emp_name, cnic, passport_no, dob, gender,
                                          mobile_no, email, join_date, ins_start_date, ins_end_date))
