-- Files first logged more than an hour after landing.
WITH f AS (
  SELECT file_name, any_value(inbox) AS inbox, min(received_ts) AS received_ts, min(logged_ts) AS first_logged_ts
  FROM file_arrivals GROUP BY file_name)
SELECT file_name, inbox, received_ts, first_logged_ts,
       CAST(floor(date_diff('microsecond', received_ts, first_logged_ts) / 1000000.0) AS BIGINT) AS delay_seconds
FROM f
WHERE floor(date_diff('microsecond', received_ts, first_logged_ts) / 1000000.0) > 3600
