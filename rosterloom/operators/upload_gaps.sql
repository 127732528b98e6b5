-- Months without a roster strictly between a client's first and last month.
WITH m AS (SELECT DISTINCT split_part(src_file, '/', 2) AS client, split_part(src_file, '/', 3) AS month FROM staged_uploads),
span AS (SELECT client, min(month) AS lo, max(month) AS hi FROM m GROUP BY client),
allm AS (SELECT client, lo, hi,
                strftime(unnest(generate_series(strptime(lo || '-01', '%Y-%m-%d'), strptime(hi || '-01', '%Y-%m-%d'),
                                                INTERVAL 1 MONTH)), '%Y-%m') AS month
         FROM span)
SELECT client, month FROM allm
WHERE month > lo AND month < hi
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.client = allm.client AND m.month = allm.month)
