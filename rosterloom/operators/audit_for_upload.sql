-- Audit rows of the smallest audited upload id.
SELECT *
FROM upload_audit
WHERE upload_id = (SELECT min(upload_id) FROM upload_audit)
