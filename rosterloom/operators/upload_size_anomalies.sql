-- Uploads far from their client's median upload size.
WITH u AS (SELECT upload_id, count(DISTINCT src_row) AS size, split_part(min(src_file), '/', 2) AS client
           FROM staged_uploads GROUP BY upload_id),
     m AS (SELECT client, CAST(median(size) AS DOUBLE) AS client_median FROM u GROUP BY client HAVING count(*) >= 3)
SELECT upload_id, client, size, client_median
FROM u JOIN m USING (client)
WHERE size < 0.5 * client_median OR size > 2 * client_median
