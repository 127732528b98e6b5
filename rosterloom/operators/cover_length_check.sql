-- Staged cover periods that do not run exactly 365 days.
SELECT DISTINCT upload_id, src_row, emp_code, ins_start_date, ins_end_date,
       CAST(ins_end_date - ins_start_date AS INTEGER) AS length_days,
       CASE WHEN ins_end_date - ins_start_date < 0 THEN 'REVERSED'
            WHEN ins_end_date - ins_start_date = 0 THEN 'ZERO'
            WHEN ins_end_date - ins_start_date < 365 THEN 'SHORT'
            ELSE 'LONG' END AS issue
FROM staged_uploads
WHERE ins_start_date IS NOT NULL AND ins_end_date IS NOT NULL AND ins_end_date - ins_start_date <> 365
